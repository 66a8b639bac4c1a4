-- The date layouts of each sender and the doubtful dates among them.
WITH tidy_orders AS $parsed_lines
SELECT sender, date_format, count(*) AS line_count,
       count(*) FILTER (date_format IN ('mdy', 'dmy') AND day(order_day) <= 12
                        AND day(order_day) <> order_month) AS ambiguous_lines,
       count(*) FILTER (order_day > landed_ts::DATE) AS future_lines,
       min(order_day) AS first_day, max(order_day) AS last_day
FROM $enrichment LEFT JOIN feed_files USING (file_id)
GROUP BY ALL
