-- The staging table of the feed, less the time of the run.
SELECT * EXCLUDE (file_id, line_no) FROM $winning_lines
