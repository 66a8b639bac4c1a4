-- The number in `amount_text`, or null.
CASE WHEN regexp_full_match(amount_text, '(?i)[+-]?(nan|inf|infinity)')
       OR (regexp_full_match(replace(amount_text, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND NOT regexp_matches(amount_text, '(^|\D)_|_(\D|\z)'))
     THEN TRY_CAST(replace(amount_text, '_', '') AS DOUBLE) END
