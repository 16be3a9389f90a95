-- uses: latest_gifts, postal_lines
WITH used AS (
    SELECT code_postal, count(*) AS n_rows,
           coalesce(sum(montant_total), 0)::DECIMAL(28, 2) AS amount
    FROM latest_gifts
    GROUP BY ALL
), matched AS (
    SELECT *,
           (SELECT count(DISTINCT co_circ) FROM postal_lines p
            WHERE p.code_postal = used.code_postal)::INT AS n_districts,
           translate(code_postal, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS tidied
    FROM used
)
SELECT * EXCLUDE (tidied),
       CASE WHEN code_postal IS NULL THEN 'missing'
            WHEN n_districts >= 2 THEN 'split'
            WHEN code_postal IN (SELECT code_postal FROM postal_lines) THEN 'listed'
            WHEN tidied IN (SELECT code_postal FROM postal_lines) THEN 'repairable'
            ELSE 'unknown' END AS verdict,
       CASE WHEN code_postal IN (SELECT code_postal FROM postal_lines) THEN NULL
            WHEN tidied IN (SELECT code_postal FROM postal_lines) THEN tidied END AS repaired_code
FROM matched
