-- The orders whose valid records disagree on date, category, quantity or price.
SELECT order_id, count(*) AS versions, count(DISTINCT order_date) AS date_values,
       count(DISTINCT category) AS category_values, count(DISTINCT qty) AS qty_values,
       count(DISTINCT amount) AS amount_values, max(record_id) FILTER (age = 1) AS kept_record_id,
       (sum(qty) FILTER (age > 1))::BIGINT AS discarded_units
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_ts DESC, record_id DESC) AS age
    FROM $enriched_records
    WHERE qty > 0 AND amount > 0
)
GROUP BY order_id
HAVING greatest(date_values, category_values, qty_values, amount_values) > 1
