-- The current orders in the columns that are published.
SELECT * EXCLUDE (record_id) FROM $current_orders
