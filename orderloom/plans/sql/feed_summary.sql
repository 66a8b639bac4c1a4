-- The monthly summary of the feed.
WITH staged AS $staged_feed
SELECT * FROM $totals_by_month
