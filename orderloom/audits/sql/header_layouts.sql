-- How each file's header compares with the expected columns.
WITH headers AS (
    SELECT file_id, regexp_replace(arg_min(line, line_no), '^\x{FEFF}', '') AS line
    FROM order_feed
    GROUP BY file_id
), named AS (
    SELECT file_id,
           list_transform($unquoted_fields, lambda name: lower(trim(name, $whitespace))) AS names,
           ['order_id', 'order_date', 'status', 'category', 'qty', 'amount', 'promotion_ids',
            'is_b2b', 'ship_service_level'] AS expected
    FROM (SELECT file_id, $comma_separated AS raw_fields FROM headers)
)
SELECT file_id,
       CASE WHEN names = expected THEN 'standard'
            WHEN names IN (expected[:6], expected[:7], expected[:8]) THEN 'short'
            WHEN names[:9] = expected THEN 'extended'
            WHEN list_has_all(names, expected[:6]) THEN 'reordered'
            WHEN list_has_any(names, expected) THEN 'renamed' ELSE 'unknown' END AS layout,
       list_min(list_filter(range(1, 10), lambda i: names[i] <> expected[i]))::INT AS first_mismatch
FROM named
