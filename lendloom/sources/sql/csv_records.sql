-- Every line with its unquoted fields, which are null if it is empty or badly quoted.
SELECT
    file_name,
    line_no,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    CASE WHEN line_text != '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
        THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
    END AS fields
FROM csv_lines
