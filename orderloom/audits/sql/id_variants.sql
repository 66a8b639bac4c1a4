-- The current orders whose ids are equal but for case and leading zeros.
SELECT order_id, first_value(order_id) OVER latest_first AS latest_order_id,
       count(*) OVER (PARTITION BY plain_id) AS spellings, status, revenue,
       row_number() OVER latest_first > 1 AS is_surplus
FROM (
    SELECT *, regexp_replace(lower(order_id), '(^|\D)0+(\d)', '\1\2', 'g') AS plain_id
    FROM $current_orders
)
WINDOW latest_first AS (PARTITION BY plain_id ORDER BY ingestion_ts DESC, record_id DESC)
QUALIFY spellings > 1
