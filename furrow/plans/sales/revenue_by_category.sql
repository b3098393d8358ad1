SELECT category, sum(price::DECIMAL(28, 2) * quantity) AS total_revenue
FROM sales_transactions
GROUP BY category
