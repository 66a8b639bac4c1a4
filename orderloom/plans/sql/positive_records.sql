-- The rows of the log whose quantity and amount are above zero.
SELECT * FROM order_records WHERE qty > 0 AND amount > 0
