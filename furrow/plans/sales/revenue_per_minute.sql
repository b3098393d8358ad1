SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, category,
       sum(price::DECIMAL(28, 2) * quantity) AS total_revenue
FROM (SELECT *, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start FROM sales_transactions)
GROUP BY window_start, category
