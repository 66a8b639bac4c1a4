-- The current orders with finite revenue, which is also given as the decimal `money`.
SELECT *, TRY_CAST(revenue AS DECIMAL(30, 2)) AS money FROM $dated_orders WHERE isfinite(revenue)
