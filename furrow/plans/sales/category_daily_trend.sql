WITH daily AS (
    SELECT make_timestamp(epoch_us(ts))::DATE AS sale_date, category, sum(price::DECIMAL(28, 2) * quantity) AS revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT today.*,
       today.revenue::DOUBLE / nullif(sum(today.revenue) OVER (PARTITION BY today.sale_date), 0) AS revenue_share,
       today.revenue - yesterday.revenue AS revenue_change
FROM daily AS today
LEFT JOIN daily AS yesterday ON yesterday.category = today.category AND yesterday.sale_date = today.sale_date - 1
