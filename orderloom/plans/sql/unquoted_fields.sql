-- The texts of the fields in the list `raw_fields`.
list_transform(raw_fields, lambda field: CASE
    WHEN field[1] = '"'
    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
         || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
    ELSE field END)
