-- The log without the cancellations whose quantity and amount are both zero.
SELECT *
FROM order_records
WHERE (lower(trim(status, $whitespace)) = 'cancelled' AND qty = 0 AND amount = 0) IS NOT TRUE
