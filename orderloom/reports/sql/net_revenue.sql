-- Each month's revenue by how its orders ended.
SELECT category, order_year, order_month, count(*) AS total_orders,
       count(*) FILTER (last_status = 'Cancelled') AS cancelled_orders,
       count(*) FILTER (last_status = 'Returned') AS returned_orders,
       sum(money)::DOUBLE AS gross_revenue,
       sum(if(last_status = 'Cancelled', money, 0))::DOUBLE AS cancelled_revenue,
       sum(if(last_status = 'Returned', money, 0))::DOUBLE AS returned_revenue,
       sum(if(last_status IN ('Cancelled', 'Returned'), 0, money))::DOUBLE AS net_revenue
FROM $priced_orders JOIN $last_records USING (order_id)
GROUP BY ALL
