-- Each current order, and whether the orders known before 2024 had its category, day and profile.
WITH earlier AS (
    SELECT *
    FROM $enriched_rows
    WHERE qty > 0 AND amount > 0 AND ingestion_ts < '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts DESC, record_id DESC) = 1
)
SELECT order_id, qty, amount, revenue, category, order_day, status, ship_service_level, is_b2b,
       has_promotion, is_express,
       if(EXISTS (FROM earlier e WHERE e.category = o.category), 1, 2) AS category_load,
       if(EXISTS (FROM earlier e WHERE e.order_day IS NOT DISTINCT FROM o.order_day), 1, 2)
           AS day_load,
       if(EXISTS (
           FROM earlier e
           WHERE e.status = o.status AND e.ship_service_level = o.ship_service_level
             AND e.is_b2b = o.is_b2b AND e.has_promotion = o.has_promotion
       ), 1, 2) AS profile_load
FROM $dated_orders o
