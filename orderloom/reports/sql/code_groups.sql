-- The codes joined by chains of orders, found by following every chain to its end.
WITH RECURSIVE uses AS $code_uses,
spokes AS (SELECT DISTINCT code, min(code) OVER (PARTITION BY order_id) AS hub FROM uses),
links AS (SELECT code AS here, hub AS there FROM spokes UNION SELECT hub, code FROM spokes),
reach AS (
    SELECT hub AS origin, hub AS code FROM spokes
    UNION
    SELECT origin, there FROM reach JOIN links ON code = here
), members AS (SELECT code, min(origin) AS group_code FROM reach GROUP BY code),
totals AS (
    SELECT group_code, count(DISTINCT code) AS group_size, count(DISTINCT order_id) AS group_orders
    FROM members JOIN uses USING (code)
    GROUP BY group_code
)
SELECT * FROM members JOIN totals USING (group_code)
