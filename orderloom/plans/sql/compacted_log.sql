-- The latest record of each order as stored, and the number of its records.
SELECT trim(coalesce(order_id, ''), $whitespace) AS order_key, *,
       count(DISTINCT record_id) OVER (PARTITION BY order_key) AS versions
FROM order_records
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY ingestion_ts DESC, record_id DESC) = 1
