-- The monthly summary of the rows of `staged`, which the caller defines.
SELECT category, order_year, order_month, count(*) AS total_orders, sum(qty)::BIGINT AS total_units,
       coalesce(sum(revenue) FILTER (NOT isfinite(revenue)),
                sum(TRY_CAST(revenue AS DECIMAL(30, 2)))::DOUBLE) AS total_revenue
FROM staged
GROUP BY ALL
