-- Each rejected line, with the order that it holds once common export faults are repaired.
WITH resplit AS (
    SELECT file_id, line_no,
           CASE WHEN len($comma_separated) >= 6 THEN $comma_separated
                ELSE regexp_extract_all(';' || line, ';("(?:[^"]|"")*"?[^;]*|[^;]*)', 1)
           END AS raw_fields
    FROM order_feed SEMI JOIN $rejected_lines USING (file_id, line_no)
), stripped AS (
    SELECT *, list_transform($unquoted_fields, lambda value: trim(value, $whitespace)) AS f
    FROM resplit
), repaired AS (
    SELECT file_id, line_no, f[1] AS id,
           trim(regexp_replace(f[5], '\.0\z', ''), $whitespace) AS qty_text,
           trim(regexp_replace(regexp_replace(f[6], '^[$$€]', ''), ',(\d\d?)\z', '.\1'),
                $whitespace) AS amount_text
    FROM stripped
)
SELECT file_id, line_no, $qty_value IS NOT NULL AND $amount_value IS NOT NULL AS recovered,
       CASE WHEN recovered THEN id END AS order_id,
       CASE WHEN recovered THEN $qty_value END AS qty,
       CASE WHEN recovered THEN $amount_value END AS amount
FROM repaired
