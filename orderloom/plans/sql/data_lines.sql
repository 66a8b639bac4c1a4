-- The lines of the feed after each file's first.
SELECT * FROM order_feed QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
