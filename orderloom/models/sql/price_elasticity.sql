-- The regression of log quantity on log price per category and kind of buyer.
SELECT category, is_b2b, count(*) AS order_count, regr_slope(ln(qty), ln(amount)) AS elasticity,
       regr_intercept(ln(qty), ln(amount)) AS intercept, corr(ln(qty), ln(amount)) ** 2 AS r_squared
FROM $priced_orders
GROUP BY category, is_b2b
HAVING count(*) >= 30 AND count(DISTINCT amount) > 1 AND count(DISTINCT qty) > 1
