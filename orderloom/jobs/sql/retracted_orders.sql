-- Each loaded order, and its winning line once resent, short and unlisted files are left out.
WITH tidy_orders AS (
    SELECT *
    FROM $parsed_lines
    WHERE qty > 0 AND amount > 0
      AND file_id NOT IN (SELECT file_id FROM $resent_files WHERE is_resend)
      AND file_id NOT IN (
          SELECT file_id FROM $delivery_verdicts WHERE verdict IN ('short', 'unlisted')
      )
), remaining AS (
    SELECT *
    FROM $enrichment
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT w.order_id,
       CASE WHEN r.file_id IS NULL THEN 'removed'
            WHEN r.file_id = w.file_id THEN 'kept' ELSE 'restored' END AS action,
       r.file_id, r.line_no, r.status, r.category, r.qty, r.revenue, r.order_year, r.order_month
FROM $winning_lines w LEFT JOIN remaining r ON r.order_id = w.order_id
