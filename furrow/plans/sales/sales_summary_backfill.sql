WITH sales AS (
    SELECT category, price::DECIMAL(28, 2) * quantity AS revenue, ts < TIMESTAMPTZ '2026-06-08 00:00:00+00' AS is_early
    FROM sales_transactions
)
SELECT 'first' AS launch, category, count(*) AS records_read, sum(revenue) AS total_revenue
FROM sales WHERE is_early GROUP BY category
UNION ALL
SELECT 'resumed', category, count(*) FILTER (NOT is_early), sum(revenue) FROM sales GROUP BY category
UNION ALL
SELECT 'fresh', category, count(*), sum(revenue) FROM sales GROUP BY category
