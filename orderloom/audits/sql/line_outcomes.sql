-- What one full load does with the lines of each file.
WITH lines AS (
    SELECT file_id, line_no,
           CASE WHEN qty IS NULL OR amount IS NULL THEN 'rejected'
                WHEN qty <= 0 OR amount <= 0 THEN 'filtered' ELSE 'valid' END AS outcome,
           row_number() OVER (
               PARTITION BY order_id, outcome ORDER BY file_id DESC, line_no DESC) AS age
    FROM $typed_lines
)
SELECT file_id, count(*) AS total_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'valid' AND age > 1) AS superseded,
       count(*) FILTER (outcome = 'valid' AND age = 1) AS staged
FROM order_feed LEFT JOIN lines USING (file_id, line_no)
GROUP BY file_id
