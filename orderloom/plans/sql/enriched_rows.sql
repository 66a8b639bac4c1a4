-- Every row of the log enriched, redeliveries included, with its order day and date format.
WITH tidy_orders AS $tidy_records
SELECT * FROM $enrichment
