-- The records that trail the newest earlier record of the log by more than each allowed delay.
SELECT allowed_hours,
       count(*) FILTER (newest > ingestion_ts + to_hours(allowed_hours)) AS late_records,
       late_records / nullif(count(record_id), 0) AS late_share
FROM unnest([0, 1, 6, 24, 72, 168, 720, 2160, 8760]) AS limits (allowed_hours)
LEFT JOIN (
    SELECT *, max(ingestion_ts) OVER (ORDER BY record_id) AS newest
    FROM (SELECT DISTINCT record_id, ingestion_ts FROM order_records)
) ON true
GROUP BY allowed_hours
