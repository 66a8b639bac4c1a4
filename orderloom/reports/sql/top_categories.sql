-- The five categories with the most revenue in each month.
SELECT order_year, order_month,
       (row_number() OVER (w ORDER BY money DESC, category))::INT AS revenue_rank, category,
       money::DOUBLE AS total_revenue,
       total_revenue / nullif(sum(money) OVER w, 0)::DOUBLE AS revenue_share
FROM $category_months
WINDOW w AS (PARTITION BY order_year, order_month)
QUALIFY revenue_rank <= 5
