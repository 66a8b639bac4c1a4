-- How long after their order date each month's new orders were first seen.
WITH openings AS (
    SELECT *, ingestion_ts::DATE - order_day AS lag
    FROM $enriched_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts, record_id) = 1
)
SELECT date_trunc('month', ingestion_ts)::DATE AS ingestion_month,
       CASE WHEN lag IS NULL THEN 'undated' WHEN lag < 0 THEN 'future' WHEN lag <= 1 THEN '0-1'
            WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS lag_band,
       count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY ingestion_month) AS share
FROM openings
GROUP BY ingestion_month, lag_band
