-- The integer in `qty_text`, or null.
CASE WHEN regexp_full_match(qty_text, '[+-]?\d+(_\d+)*')
     THEN TRY_CAST(replace(qty_text, '_', '') AS BIGINT) END
