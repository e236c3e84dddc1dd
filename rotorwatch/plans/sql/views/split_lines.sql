-- Every CSV line with its fields; a line with an unclosed quote has none.
SELECT
    file_id,
    line_no,
    regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                   '\r$', '') AS content,
    if(regexp_full_match(content || ',', '(("([^"]|"")*"|[^",][^,]*|),)+'),
       [if(field[1] = '"', field[2:-2], field)
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)],
       []) AS fields
FROM csv_lines
