-- The orders added or changed by the records ingested from July 2024 on.
WITH earlier AS (
    SELECT *
    FROM $enriched_records
    WHERE qty > 0 AND amount > 0 AND ingestion_ts < '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts DESC, record_id DESC) = 1
)
SELECT b.order_id, if(a.order_id IS NULL, 'added', 'changed') AS change,
       if(a.order_id IS NULL, NULL, concat_ws(',',
           if(a.order_date <> b.order_date, 'order_date', NULL),
           if(a.status <> b.status, 'status', NULL),
           if(a.category <> b.category, 'category', NULL),
           if(a.qty <> b.qty, 'qty', NULL),
           if(a.amount <> b.amount, 'amount', NULL),
           if(a.promotion_ids <> b.promotion_ids, 'promotion_ids', NULL),
           if(a.is_b2b <> b.is_b2b, 'is_b2b', NULL),
           if(a.ship_service_level <> b.ship_service_level, 'ship_service_level', NULL),
           if(a.revenue <> b.revenue, 'revenue', NULL),
           if(a.has_promotion <> b.has_promotion, 'has_promotion', NULL),
           if(a.is_express <> b.is_express, 'is_express', NULL),
           if(a.order_year IS DISTINCT FROM b.order_year, 'order_year', NULL),
           if(a.order_month IS DISTINCT FROM b.order_month, 'order_month', NULL)
       )) AS changed_columns,
       a.revenue AS revenue_before, b.revenue AS revenue_after
FROM $current_orders b LEFT JOIN earlier a ON a.order_id = b.order_id
WHERE changed_columns IS DISTINCT FROM ''
