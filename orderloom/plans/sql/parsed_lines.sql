-- The well-formed data lines as order rows.
SELECT * EXCLUDE (n_fields) FROM $typed_lines WHERE qty IS NOT NULL AND amount IS NOT NULL
