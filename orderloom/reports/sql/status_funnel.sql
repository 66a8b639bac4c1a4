-- Each month's new orders that were paid, then shipped, then delivered.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts, record_id) AS step
    FROM $enriched_records
), paid AS (
    SELECT *, min(step) FILTER (status = 'Paid') OVER (PARTITION BY order_id) AS paid_at FROM steps
), shipped AS (
    SELECT *, min(step) FILTER (status = 'Shipped' AND step > paid_at) OVER w AS shipped_at,
           date_trunc('month', min(ingestion_ts) OVER w)::DATE AS cohort_month
    FROM paid
    WINDOW w AS (PARTITION BY order_id)
)
SELECT cohort_month, count(*) FILTER (step = 1) AS seen, count(*) FILTER (step = paid_at) AS paid,
       count(*) FILTER (step = shipped_at) AS shipped,
       count(DISTINCT order_id) FILTER (status = 'Delivered' AND step > shipped_at) AS delivered
FROM shipped
GROUP BY cohort_month
