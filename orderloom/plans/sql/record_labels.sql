-- The normalised labels of every row of the log.
SELECT record_id, status, category FROM $enriched_rows
