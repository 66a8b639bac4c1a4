-- Each category's monthly revenue against the month and the year before.
WITH months AS (SELECT *, order_year * 12 + order_month AS n FROM $category_months)
SELECT m.category, m.order_year, m.order_month, m.money::DOUBLE AS total_revenue,
       (sum(m.money) OVER (PARTITION BY m.category, m.order_year ORDER BY m.n))::DOUBLE
           AS ytd_revenue,
       total_revenue / nullif(last_month.money, 0)::DOUBLE AS month_ratio,
       total_revenue / nullif(last_year.money, 0)::DOUBLE AS year_ratio
FROM months m
LEFT JOIN months last_month ON last_month.category = m.category AND last_month.n = m.n - 1
LEFT JOIN months last_year ON last_year.category = m.category AND last_year.n = m.n - 12
