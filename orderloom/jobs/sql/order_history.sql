-- Every version of each order and its period of validity.
WITH starts AS (
    SELECT *
    FROM $enriched_records
    WHERE qty > 0 AND amount > 0
    QUALIFY (status, category, qty, amount) IS DISTINCT FROM
        lag((status, category, qty, amount)) OVER (
            PARTITION BY order_id ORDER BY ingestion_ts, record_id)
)
SELECT order_id, row_number() OVER w AS version, status, category, qty, amount,
       ingestion_ts AS valid_from, lead(ingestion_ts) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_ts, record_id)
