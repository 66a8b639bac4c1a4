-- The moves from one status to the next.
WITH stays AS (
    SELECT *
    FROM $enriched_records
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY ingestion_ts, record_id)
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER w AS to_status,
           epoch_us(lead(ingestion_ts) OVER w) - epoch_us(ingestion_ts) AS micros
    FROM stays
    WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_ts, record_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(micros) / 3600e6 AS mean_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
