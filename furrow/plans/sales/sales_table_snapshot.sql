SELECT *, make_timestamp(epoch_us(ts))::DATE AS sale_date
FROM sales_transactions
