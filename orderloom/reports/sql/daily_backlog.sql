-- The orders in each open status at the end of every day.
WITH stays AS (
    SELECT status, since, until, count(*) AS n
    FROM (
        SELECT status, ingestion_ts::DATE AS since,
               lead(ingestion_ts::DATE, 1, DATE 'infinity') OVER (
                   PARTITION BY order_id ORDER BY ingestion_ts, record_id) AS until
        FROM $enriched_records
    )
    GROUP BY ALL
), grid AS (
    SELECT day, unnest(['Pending', 'Paid', 'On Hold', 'Shipped']) AS status FROM $reporting_days
)
SELECT day AS backlog_day, g.status, coalesce(sum(n), 0)::BIGINT AS open_orders
FROM grid g LEFT JOIN stays s ON s.status = g.status AND since <= day AND day < until
GROUP BY ALL
