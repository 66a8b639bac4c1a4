-- The orders priced over ten times above or below their category's median.
WITH prices AS $priced_orders,
medians AS (
    SELECT category, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM prices
    GROUP BY category
)
SELECT order_id, category, amount, median_amount,
       CASE WHEN amount > 10 * median_amount THEN 'high'
            WHEN 10 * amount < median_amount THEN 'low' END AS side
FROM prices JOIN medians USING (category)
WHERE side IS NOT NULL
