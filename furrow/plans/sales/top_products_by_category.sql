WITH totals AS (
    SELECT category, product_id, sum(price::DECIMAL(28, 2) * quantity) AS revenue, sum(quantity)::BIGINT AS units
    FROM sales_transactions
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS rank_no,
       product_id, revenue, units
FROM totals
QUALIFY rank_no <= 10
