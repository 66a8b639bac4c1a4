-- Mean revenue with and without a promotion.
SELECT category, is_b2b, count(promoted) AS promoted_orders, count(plain) AS plain_orders,
       avg(promoted) AS promoted_mean, avg(plain) AS plain_mean,
       promoted_mean / nullif(plain_mean, 0) AS revenue_ratio,
       sqrt(var_samp(promoted) / promoted_orders + var_samp(plain) / plain_orders) AS standard_error
FROM (
    SELECT *, if(has_promotion, revenue, NULL) AS promoted, if(has_promotion, NULL, revenue) AS plain
    FROM $priced_orders
)
GROUP BY category, is_b2b
