-- The orders staged as live although their last record cancels them.
SELECT order_id, status AS staged_status, category, revenue, last_record_id AS cancel_record_id,
       last_ts AS cancelled_ts
FROM $current_orders JOIN $last_records USING (order_id)
WHERE status <> 'Cancelled' AND last_status = 'Cancelled'
