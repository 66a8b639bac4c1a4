-- The orders, units and revenue behind each promotion code.
SELECT code, count(*) AS order_count, sum(qty)::BIGINT AS total_units,
       sum(money)::DOUBLE AS total_revenue, sum(revenue / codes) AS attributed_revenue,
       min(order_day) AS first_day, max(order_day) AS last_day
FROM (SELECT *, unnest($promotion_codes) AS code, len($promotion_codes) AS codes FROM $priced_orders)
GROUP BY code
