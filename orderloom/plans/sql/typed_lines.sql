-- Each data line as an order row, with null for a number that is absent or bad.
SELECT file_id, line_no, n_fields,
       trim(COLUMNS(['order_id', 'order_date', 'status', 'category']), $whitespace),
       $qty_value AS qty, $amount_value AS amount,
       trim(coalesce(promotion_ids, ''), $whitespace) AS promotion_ids,
       trim(coalesce(is_b2b, 'False'), $whitespace) AS is_b2b,
       trim(coalesce(ship_service_level, ''), $whitespace) AS ship_service_level
FROM (
    SELECT *, trim(qty, $whitespace) AS qty_text, trim(amount, $whitespace) AS amount_text
    FROM $split_lines
)
