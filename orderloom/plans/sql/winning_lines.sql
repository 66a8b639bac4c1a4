-- Each order's last valid line, enriched.
WITH tidy_orders AS (SELECT * FROM $parsed_lines WHERE qty > 0 AND amount > 0)
SELECT * EXCLUDE (order_day, date_format)
FROM $enrichment
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, line_no DESC) = 1
