-- The fields of `line` as they were written.
regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
