-- Each record once, tidied and enriched.
SELECT DISTINCT * EXCLUDE (order_day, date_format) FROM $enriched_rows
