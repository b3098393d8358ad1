SELECT amount, count(*) AS sale_count, sum(amount) AS total_revenue
FROM (SELECT price::DECIMAL(28, 2) * quantity AS amount FROM sales_transactions)
GROUP BY amount
