SELECT transaction_id, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(price::DECIMAL(28, 2) * quantity) AS revenue
FROM sales_transactions
GROUP BY transaction_id
HAVING count(*) > 1
