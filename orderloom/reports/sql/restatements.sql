-- Each month's totals at its close and in the end. The log is deduplicated anew for every close.
WITH valid AS (
    SELECT *, make_date(order_year, order_month, 1) + INTERVAL 1 MONTH AS own_close
    FROM $enriched_records
    WHERE qty > 0 AND amount > 0
), closes AS (SELECT DISTINCT order_id, own_close AS close FROM valid),
closed AS (
    SELECT *
    FROM valid JOIN closes USING (order_id)
    WHERE ingestion_ts < close
    QUALIFY own_close = close AND row_number() OVER (
        PARTITION BY order_id, close ORDER BY ingestion_ts DESC, record_id DESC) = 1
), sides AS (
    SELECT category, order_year, order_month, TRY_CAST(revenue AS DECIMAL(30, 2)) AS at_close
    FROM closed
    WHERE isfinite(revenue)
    UNION ALL BY NAME
    SELECT category, order_year, order_month, money AS at_end
    FROM $priced_orders
    WHERE order_year IS NOT NULL
)
SELECT category, order_year, order_month, count(at_close) AS closed_orders,
       count(at_end) AS final_orders, coalesce(sum(at_close), 0)::DOUBLE AS closed_revenue,
       coalesce(sum(at_end), 0)::DOUBLE AS final_revenue,
       sum(coalesce(at_end, -at_close))::DOUBLE AS revenue_change
FROM sides
GROUP BY ALL
