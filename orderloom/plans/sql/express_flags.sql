-- Whether each row of the log is shipped express.
SELECT record_id, ship_service_level, is_express FROM $enriched_rows
