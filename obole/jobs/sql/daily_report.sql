-- uses: amounts_digest, donors_digest, switcher_text_parts
WITH texts(kind, report_date, digest) AS (
    SELECT 'amounts', * FROM amounts_digest
    UNION ALL SELECT 'donors', * FROM donors_digest
    UNION ALL SELECT 'switchers', report_date, left(concat(heading, latest_body, footer), 276)
              FROM switcher_text_parts
)
SELECT *, length(digest)::INT AS n_chars
FROM texts
WHERE report_date = (SELECT max(report_date) FROM texts)
