-- The orders that open, not as cancelled, from July 2024 on, and whether they were cancelled.
SELECT order_id,
       order_id IN (SELECT order_id FROM $enriched_records WHERE status = 'Cancelled') AS cancelled
FROM $enriched_records
WHERE qty > 0 AND amount > 0 AND isfinite(revenue)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts, record_id) = 1
    AND status <> 'Cancelled' AND ingestion_ts >= '2024-07-01'
