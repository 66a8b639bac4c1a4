-- The order year and month of every row of the log.
SELECT record_id, order_date, order_year, order_month FROM $enriched_rows
