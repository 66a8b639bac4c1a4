-- Each order's latest valid record, with its order day.
SELECT * EXCLUDE (date_format)
FROM $enriched_rows
WHERE qty > 0 AND amount > 0
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts DESC, record_id DESC) = 1
