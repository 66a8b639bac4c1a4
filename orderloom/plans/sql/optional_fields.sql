-- The optional fields of each data line, with defaults where they are absent.
SELECT file_id, line_no,
       CASE WHEN n_fields > 6 THEN promotion_ids ELSE '' END AS promotion_ids,
       CASE WHEN n_fields > 7 THEN is_b2b ELSE 'False' END AS is_b2b,
       CASE WHEN n_fields > 8 THEN ship_service_level ELSE '' END AS ship_service_level
FROM $split_lines
