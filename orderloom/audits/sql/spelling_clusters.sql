-- The categories joined by chains of single edits, found by comparing all pairs.
WITH RECURSIVE labels AS (
    SELECT category, lower(category) AS text, count(*) AS order_count
    FROM $current_orders
    WHERE category <> ''
    GROUP BY category
), links AS (
    SELECT a.category AS here, b.category AS there
    FROM labels a, labels b
    WHERE length(a.category) >= 4 AND length(b.category) >= 4
      AND abs(length(a.text) - length(b.text)) <= 1
      AND len(list_filter(range(length(a.text) + 1), lambda i:
              left(a.text, i) = left(b.text, i)
              AND (substr(a.text, i + 2) IN (substr(b.text, i + 1), substr(b.text, i + 2))
                   OR substr(a.text, i + 1) = substr(b.text, i + 2)))) > 0
), reach AS (
    SELECT category AS origin, category AS member FROM labels
    UNION
    SELECT origin, there FROM reach JOIN links ON member = here
)
SELECT o.category, o.order_count,
       first(m.category ORDER BY m.order_count DESC, m.category) AS canonical,
       count(*) AS cluster_labels, sum(m.order_count)::BIGINT AS cluster_orders
FROM reach JOIN labels o ON origin = o.category JOIN labels m ON member = m.category
GROUP BY o.category, o.order_count
