-- A verdict on every file that was announced or received.
SELECT file_id, sender, declared_lines, coalesce(received, 0) AS actual_lines,
       CASE WHEN file_path IS NULL THEN 'unlisted' WHEN actual_lines = 0 THEN 'missing'
            WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN actual_lines < declared_lines THEN 'short'
            WHEN actual_lines > declared_lines THEN 'long' ELSE 'complete' END AS verdict
FROM feed_files
FULL JOIN (SELECT file_id, count(*) AS received FROM order_feed GROUP BY ALL) USING (file_id)
