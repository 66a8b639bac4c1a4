-- The staging table as of April 2024, with the first quarter of 2024 rebuilt from the whole log.
WITH versions AS (
    SELECT *, coalesce(order_year = 2024 AND order_month <= 3, false) AS backfilled,
           ingestion_ts < '2024-04-01' AS known,
           row_number() OVER (
               PARTITION BY order_id ORDER BY ingestion_ts DESC, record_id DESC) AS age,
           row_number() OVER (
               PARTITION BY order_id, known ORDER BY ingestion_ts DESC, record_id DESC) AS age_then
    FROM $enriched_records
    WHERE qty > 0 AND amount > 0
)
SELECT order_id, status, category, qty, revenue, order_year, order_month, record_id, backfilled
FROM versions
WHERE CASE WHEN backfilled THEN age = 1 ELSE known AND age_then = 1 END
