-- The snapshot with the log merged into it, and what the merge did to each order.
WITH target AS (
    WITH tidy_orders AS (
        SELECT order_id,
               trim(coalesce(COLUMNS(['order_date', 'status', 'category']), ''), $whitespace),
               qty, amount,
               trim(coalesce(COLUMNS(['promotion_ids', 'is_b2b', 'ship_service_level']), ''),
                    $whitespace),
               ingestion_ts
        FROM order_snapshot
    )
    SELECT * EXCLUDE (order_day, date_format) FROM $enrichment WHERE qty > 0 AND amount > 0
), incoming AS $published_orders
SELECT i.*, CASE WHEN t.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM incoming i LEFT JOIN target t ON i.order_id = t.order_id
WHERE t.order_id IS NULL OR i.ingestion_ts > t.ingestion_ts
UNION ALL
SELECT t.*, CASE WHEN i.order_id IS NULL THEN 'untouched' ELSE 'stale' END
FROM target t LEFT JOIN incoming i ON i.order_id = t.order_id
WHERE i.order_id IS NULL OR i.ingestion_ts <= t.ingestion_ts
