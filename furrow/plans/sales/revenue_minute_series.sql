WITH traded AS (
    SELECT category, floor(epoch(ts) / 60)::BIGINT AS minute_no, sum(price::DECIMAL(28, 2) * quantity) AS revenue
    FROM sales_transactions
    GROUP BY ALL
), grid AS (
    SELECT category, day_no * 1440 + unnest(range(1440)) AS minute_no
    FROM (SELECT DISTINCT category, floor(minute_no / 1440)::BIGINT AS day_no FROM traded)
), series AS (
    SELECT category, minute_no, coalesce(revenue, 0) AS revenue
    FROM grid LEFT JOIN traded USING (category, minute_no)
)
SELECT category, to_timestamp(minute_no * 60) AS minute_start, revenue,
       sum(revenue) OVER (PARTITION BY category ORDER BY minute_no RANGE 59 PRECEDING) AS revenue_last_hour
FROM series
