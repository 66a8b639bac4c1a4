-- The raw spellings under each normalised label.
WITH stored AS (SELECT DISTINCT * FROM order_records),
spellings AS (
    SELECT field, label, spelling, count(*) AS n
    FROM (
        SELECT unnest(['category', 'status']) AS field, unnest([e.category, e.status]) AS label,
               unnest([coalesce(s.category, ''), coalesce(s.status, '')]) AS spelling
        FROM stored s JOIN $enriched_records e USING (record_id)
    )
    GROUP BY ALL
)
SELECT field, label, sum(n)::BIGINT AS record_count, count(*) AS spellings,
       first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_count
FROM spellings
GROUP BY field, label
