-- The date of each record and its layout.
SELECT DISTINCT record_id, date_format, order_day, order_year, order_month FROM $enriched_rows
