-- The monthly summary of the merged staging table, computed afresh.
WITH staged AS $merged_staging
SELECT * FROM $totals_by_month
