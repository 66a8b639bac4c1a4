-- The sets of up to four codes that at least 5 orders, and 0.2% of those with a code, carry.
WITH RECURSIVE uses AS $code_uses,
repeated AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY code) >= 5),
subsets AS (
    SELECT order_id, [code] AS codes FROM repeated
    UNION ALL
    SELECT order_id, codes || [code]
    FROM subsets JOIN repeated USING (order_id)
    WHERE code > codes[-1] AND len(codes) < 4
), total AS (SELECT count(DISTINCT order_id) AS n FROM uses)
SELECT array_to_string(codes, ',') AS code_set, len(codes)::INT AS set_size,
       count(*) AS order_count, count(*) / n AS support
FROM subsets, total
GROUP BY codes, n
HAVING count(*) >= 5 AND count(*) * 500 >= n
