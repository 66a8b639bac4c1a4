-- The quantity and amount of each data line.
SELECT file_id, line_no, qty, amount FROM $typed_lines
