-- Each order's last record, valid or not.
SELECT order_id, status AS last_status, record_id AS last_record_id, ingestion_ts AS last_ts
FROM $enriched_records
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts DESC, record_id DESC) = 1
