-- All orders ranked by revenue and classed by the revenue before them.
SELECT order_id, revenue, revenue_rank, through::DOUBLE AS cumulative_revenue,
       CASE WHEN (through - money) * 5 < total * 4 THEN 'A'
            WHEN (through - money) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER w AS revenue_rank, sum(money) OVER w AS through,
           sum(money) OVER () AS total
    FROM $priced_orders
    WINDOW w AS (ORDER BY revenue DESC, order_id)
)
