-- Each file with data lines, and the files that have exactly the same ones.
SELECT file_id, len(content) AS data_lines, min(file_id) OVER w AS original_file_id,
       count(*) OVER w AS copies, file_id <> original_file_id AS is_resend
FROM (SELECT file_id, list(line ORDER BY line_no) AS content FROM $data_lines GROUP BY file_id)
WINDOW w AS (PARTITION BY content)
