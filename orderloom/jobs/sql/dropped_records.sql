-- The records that fail cleaning and why they do.
SELECT DISTINCT record_id, order_id, status, qty, amount,
       CASE WHEN qty IS NULL THEN 'missing_qty' WHEN amount IS NULL THEN 'missing_amount'
            WHEN qty <= 0 THEN 'nonpositive_qty' WHEN amount <= 0 THEN 'nonpositive_amount'
       END AS reason
FROM order_records
WHERE reason IS NOT NULL
