-- Each category's revenue on every day, and over the 7 and 28 days up to it.
WITH daily AS (
    SELECT category, order_day, count(*) AS n, sum(money) AS money FROM $priced_orders GROUP BY ALL
), grid AS (
    SELECT *
    FROM (SELECT DISTINCT category FROM daily WHERE year(order_day) IN (2023, 2024)),
         $reporting_days
)
SELECT g.category, day AS order_day, sum(if(d.order_day = day, n, 0))::BIGINT AS order_count,
       sum(if(d.order_day = day, money, 0))::DOUBLE AS revenue,
       sum(if(d.order_day > day - 7, money, 0))::DOUBLE AS revenue_7d,
       coalesce(sum(money), 0)::DOUBLE AS revenue_28d
FROM grid g LEFT JOIN daily d ON d.category = g.category AND d.order_day BETWEEN day - 27 AND day
GROUP BY g.category, day
