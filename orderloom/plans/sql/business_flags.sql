-- Whether each row of the log comes from a business buyer.
SELECT record_id, is_b2b FROM $enriched_rows
