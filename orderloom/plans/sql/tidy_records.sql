-- Every row of the log, with its text stripped and never null.
SELECT record_id,
       trim(coalesce(COLUMNS(['order_id', 'order_date', 'status', 'category']), ''), $whitespace),
       qty, amount,
       trim(coalesce(COLUMNS(['promotion_ids', 'is_b2b', 'ship_service_level']), ''), $whitespace),
       ingestion_ts
FROM order_records
