-- The hours from shipping to delivery per service level.
WITH log AS $enriched_records,
shipments AS (
    SELECT order_id, ingestion_ts AS shipped_ts, lower(ship_service_level) AS service_level
    FROM log
    WHERE status = 'Shipped'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts, record_id) = 1
), times AS (
    SELECT order_id, service_level,
           min(epoch_us(ingestion_ts) - epoch_us(shipped_ts)) / 3600e6 AS lead_hours
    FROM shipments JOIN log USING (order_id)
    WHERE status = 'Delivered' AND ingestion_ts >= shipped_ts
    GROUP BY ALL
)
SELECT service_level, count(*) AS order_count, avg(lead_hours) AS mean_hours,
       list(lead_hours ORDER BY lead_hours)[(count(*) + 1) // 2] AS median_hours,
       list(lead_hours ORDER BY lead_hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM times
GROUP BY service_level
