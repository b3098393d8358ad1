SELECT (row_number() OVER (ORDER BY transaction_id, ts))::INT AS row_no, *
FROM sales_transactions
QUALIFY row_no <= 10
