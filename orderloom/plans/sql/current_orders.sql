-- Each order's latest valid record.
SELECT * EXCLUDE (order_day, record_id), record_id FROM $dated_orders
