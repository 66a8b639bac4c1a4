-- Orders, units and revenue of the current orders per category and month.
WITH staged AS $current_orders
SELECT * FROM $totals_by_month
