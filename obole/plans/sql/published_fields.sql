-- Each published line with its unquoted fields, which are null if its quoting is broken.
SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                          lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
       END AS fields
FROM published_lines
