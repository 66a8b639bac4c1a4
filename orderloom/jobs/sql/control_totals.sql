-- Control totals of the current orders per order month.
SELECT order_year, order_month, count(*) AS total_orders, sum(qty)::BIGINT AS total_units,
       coalesce(sum(TRY_CAST(revenue AS DECIMAL(30, 2))), 0)::DOUBLE AS finite_revenue,
       count(*) FILTER (NOT isfinite(revenue)) AS nonfinite_orders,
       max(ingestion_ts) AS last_ingestion_ts
FROM $current_orders
GROUP BY ALL
