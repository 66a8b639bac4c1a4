-- Labels, revenue, flags and dates for the rows of `tidy_orders`, which the caller defines.
SELECT * REPLACE (
           array_to_string(list_transform(
               regexp_extract_all(status, '[\p{Lu}\p{Ll}\p{Lt}]+|(?s).'),
               lambda word: upper(word[1]) || lower(word[2:])), '') AS status,
           array_to_string(list_transform(
               regexp_extract_all(category, '[\p{Lu}\p{Ll}\p{Lt}]+|(?s).'),
               lambda word: upper(word[1]) || lower(word[2:])), '') AS category,
           lower(is_b2b) = 'true' AS is_b2b),
       printf('%.2f', qty * amount)::DOUBLE AS revenue,
       promotion_ids <> '' AS has_promotion,
       lower(ship_service_level) = 'expedited' AS is_express,
       year(order_day)::INT AS order_year,
       month(order_day)::INT AS order_month
FROM (
    SELECT * EXCLUDE (layout, moment),
           CASE WHEN year(moment) > 0 THEN layout ELSE 'none' END AS date_format,
           CASE WHEN year(moment) > 0 THEN moment::DATE END AS order_day
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(order_date, '\d\d?-[\d ]?\d-\d\d') THEN 'mdy'
                    WHEN regexp_full_match(order_date, '\d{4}-\d\d?-[\d ]?\d') THEN 'ymd'
                    WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') THEN 'dmy'
               END AS layout,
               CASE layout WHEN 'mdy' THEN try_strptime(replace(order_date, ' ', ''), '%m-%d-%y')
                           WHEN 'ymd' THEN try_strptime(replace(order_date, ' ', ''), '%Y-%m-%d')
                           WHEN 'dmy' THEN try_strptime(order_date, '%d/%m/%Y')
               END AS moment
        FROM tidy_orders
    )
)
