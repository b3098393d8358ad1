SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY ts, transaction_id) AS running_total
FROM (SELECT transaction_id, ts, category, price::DECIMAL(28, 2) * quantity AS revenue FROM sales_transactions)
