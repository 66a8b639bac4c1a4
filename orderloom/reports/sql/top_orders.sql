-- The ten largest orders of each category.
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, order_id))::INT
           AS revenue_rank,
       order_id, status, qty, amount, revenue
FROM $priced_orders
QUALIFY revenue_rank <= 10
