-- What the quality gate decides for each file, and how many staged orders come from it.
WITH lines AS $typed_lines,
files AS (
    SELECT file_id, count(lines.line_no) AS data_lines,
           count(lines.line_no) FILTER (qty IS NULL OR amount IS NULL) AS rejected_lines,
           rejected_lines * 10 > data_lines AS held
    FROM (SELECT DISTINCT file_id FROM order_feed) LEFT JOIN lines USING (file_id)
    GROUP BY file_id
), winners AS (
    SELECT order_id, max(file_id) AS file_id
    FROM lines JOIN files USING (file_id)
    WHERE NOT held AND qty > 0 AND amount > 0
    GROUP BY order_id
)
SELECT files.*, count(order_id) AS staged_orders
FROM files LEFT JOIN winners USING (file_id)
GROUP BY ALL
