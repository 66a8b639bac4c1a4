-- A profile of each of the nine order fields.
WITH names AS (
    SELECT unnest(['order_id', 'order_date', 'status', 'category', 'promotion_ids', 'is_b2b',
                   'ship_service_level']) AS column_name
), cells AS (
    SELECT record_id, column_name, text
    FROM order_records UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        order_id, order_date, status, category, promotion_ids, is_b2b, ship_service_level))
)
SELECT column_name, count(record_id) AS row_count, count(record_id) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       count(*) FILTER (trim(text, $whitespace) = '') AS blank_count,
       max(length(text))::INT AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'qty', count(*), count(*) - count(qty), count(DISTINCT qty), NULL, NULL, min(qty), max(qty)
FROM order_records
UNION ALL
SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount), NULL, NULL,
       min(amount) FILTER (isfinite(amount)), max(amount) FILTER (isfinite(amount))
FROM order_records
