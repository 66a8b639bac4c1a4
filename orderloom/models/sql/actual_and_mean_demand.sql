-- Each category's orders in the last quarter of 2024, and its mean of the twelve months before.
SELECT category, 2024 AS order_year, target AS order_month,
       count(*) FILTER (o.order_year = 2024 AND o.order_month = target) AS actual_orders,
       count(*) FILTER (order_day BETWEEN '2023-10-01' AND '2024-09-30') / 12 AS baseline_orders
FROM (SELECT *, unnest([10, 11, 12]) AS target FROM $dated_orders) o
GROUP BY category, target
HAVING baseline_orders > 0
