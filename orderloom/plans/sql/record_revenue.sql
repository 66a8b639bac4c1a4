-- The revenue of every row of the log.
SELECT record_id, qty, amount, revenue FROM $enriched_rows
