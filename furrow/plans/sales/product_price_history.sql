WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY ts, transaction_id) AS is_new
    FROM sales_transactions
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY product_id ORDER BY ts, transaction_id) AS version_no
    FROM marked
)
SELECT product_id, version_no, price, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, count(*) AS sale_count
FROM numbered
GROUP BY product_id, version_no, price
