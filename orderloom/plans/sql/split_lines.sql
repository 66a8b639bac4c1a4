-- The nine fields of each data line as text, null where absent.
SELECT file_id, line_no, len(f)::INT AS n_fields, f[1] AS order_id, f[2] AS order_date,
       f[3] AS status, f[4] AS category, f[5] AS qty, f[6] AS amount, f[7] AS promotion_ids,
       f[8] AS is_b2b, f[9] AS ship_service_level
FROM (
    SELECT *, $unquoted_fields AS f
    FROM (SELECT *, $comma_separated AS raw_fields FROM $data_lines)
)
