-- The exact revenue of each category in each month.
SELECT category, order_year, order_month, sum(money) AS money
FROM $priced_orders
WHERE order_year IS NOT NULL
GROUP BY ALL
