WITH medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM sales_transactions
    GROUP BY product_id
    HAVING count(*) >= 5 AND median_price > 0
)
SELECT transaction_id, ts, product_id, price, median_price
FROM sales_transactions JOIN medians USING (product_id)
WHERE price > 3 * median_price OR 3 * price < median_price
