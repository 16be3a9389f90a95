-- The decoded, unquoted fields of each properly quoted line. A header has a null line_no.
WITH received AS (
    SELECT download_id, NULL AS line_no, header_line AS bytes FROM downloads
    UNION ALL
    SELECT download_id, line_no, line_bytes FROM download_lines
), numbered AS (
    SELECT download_id, line_no,
           list_transform(regexp_extract_all(hex(bytes), '..'), lambda h: ('0x' || h)::INT) AS codes
    FROM received
    WHERE bytes IS NOT NULL
), decoded AS (
    -- The text lists the Windows-1252 characters for the bytes 128 to 159.
    SELECT download_id, line_no,
           concat(array_to_string(list_transform(codes, lambda code: if(code BETWEEN 128 AND 159,
                      substr('€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ', code - 127, 1), chr(code))), ''),
                  ';') AS line
    FROM numbered
)
SELECT download_id, line_no,
       list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^";]*);', 1),
                      lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
FROM decoded
WHERE regexp_full_match(line, '(("([^"]|"")*"|[^";]*);)+')
