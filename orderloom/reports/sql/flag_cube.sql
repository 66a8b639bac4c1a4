-- Each year's orders by every subset of the three flags.
SELECT order_year, is_b2b, is_express, has_promotion, count(*) AS total_orders,
       sum(qty)::BIGINT AS total_units, sum(money)::DOUBLE AS total_revenue,
       total_revenue / total_orders AS mean_revenue, total_orders / max(of_year) AS order_share
FROM (SELECT *, count(*) OVER (PARTITION BY order_year) AS of_year FROM $priced_orders)
GROUP BY order_year, CUBE (is_b2b, is_express, has_promotion)
