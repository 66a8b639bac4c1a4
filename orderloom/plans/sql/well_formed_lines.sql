-- The data lines that parse.
SELECT * FROM order_feed SEMI JOIN $parsed_lines USING (file_id, line_no)
