-- Each day's order count against the 28 days before it.
WITH counts AS (
    SELECT day AS order_day, count(order_id) AS order_count
    FROM (SELECT day FROM $reporting_days UNION SELECT day - 28 FROM $reporting_days)
    LEFT JOIN $dated_orders o ON o.order_day = day
    GROUP BY day
), baselines AS (
    SELECT *, list(order_count) OVER (
        ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM counts
)
SELECT order_day, order_count, list_avg(earlier) AS baseline_mean,
       list_stddev_samp(earlier) AS baseline_sd,
       27 * (28 * order_count - list_sum(earlier)) ** 2
           > 9 * list_sum(list_transform(earlier, lambda n: (28 * n - list_sum(earlier)) ** 2))
           AS is_anomaly
FROM baselines
WHERE order_day >= '2023-01-01'
