SELECT ['date_category', 'date', 'category', 'all'][grouping(sale_date, category) + 1] AS grain,
       sale_date, category, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       count(DISTINCT product_id) AS product_count, sum(price::DECIMAL(28, 2) * quantity) AS revenue
FROM (SELECT *, make_timestamp(epoch_us(ts))::DATE AS sale_date FROM sales_transactions)
GROUP BY CUBE (sale_date, category)
HAVING count(*) > 0
