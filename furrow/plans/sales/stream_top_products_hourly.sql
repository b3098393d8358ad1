WITH totals AS (
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, product_id,
           sum(price::DECIMAL(28, 2) * quantity) AS revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY revenue DESC, product_id))::INT AS rank_no,
       product_id, revenue
FROM totals
QUALIFY rank_no <= 5
