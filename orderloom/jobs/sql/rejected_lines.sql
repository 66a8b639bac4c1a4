-- The malformed data lines and why they are.
SELECT file_id, line_no,
       CASE WHEN n_fields < 5 THEN 'too_few_fields' WHEN qty IS NULL THEN 'bad_qty'
            WHEN n_fields = 5 THEN 'too_few_fields' ELSE 'bad_amount' END AS reason,
       line[:80] AS line_prefix
FROM $typed_lines JOIN order_feed USING (file_id, line_no)
WHERE qty IS NULL OR amount IS NULL
