-- uses: download_fields
WITH RECURSIVE headings AS (
    SELECT download_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS raw_name
    FROM download_fields
    WHERE line_no IS NULL
), plain AS MATERIALIZED (
    SELECT *,
           translate(replace(replace(strip_accents(lower(raw_name)), 'œ', 'oe'), 'æ', 'ae'),
                     '''’', '') AS letters,
           coalesce(nullif(trim(regexp_replace(letters, '[^a-z0-9]+', '_', 'g'), '_'), ''), 'x')
               AS name
    FROM headings
), named AS (
    SELECT download_id, field_no, raw_name, [name] AS taken FROM plain WHERE field_no = 1
    UNION ALL
    SELECT p.download_id, p.field_no, p.raw_name,
           list_append(taken, list_filter(
               list_transform(range(1, p.field_no + 1),
                              lambda i: if(i = 1, name, name || '_' || i)),
               lambda candidate: NOT list_contains(taken, candidate))[1])
    FROM named n JOIN plain p ON p.download_id = n.download_id AND p.field_no = n.field_no + 1
)
SELECT download_id, field_no, raw_name, taken[-1] AS column_name FROM named
