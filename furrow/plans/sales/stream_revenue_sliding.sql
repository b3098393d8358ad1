WITH memberships AS (
    SELECT *, to_timestamp((floor(epoch(ts) / 60) - unnest(range(5))) * 60) AS window_start
    FROM sales_transactions
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, category,
       count(*) AS sale_count, sum(price::DECIMAL(28, 2) * quantity) AS total_revenue
FROM memberships
GROUP BY window_start, category
