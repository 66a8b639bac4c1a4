-- The monthly summary with subtotals and the grand total.
SELECT CASE grouping(category, order_year, order_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, order_year, order_month, count(*) AS total_orders,
       sum(qty)::BIGINT AS total_units, sum(money)::DOUBLE AS total_revenue
FROM $priced_orders
GROUP BY ROLLUP (category, order_year, order_month)
HAVING count(*) > 0
