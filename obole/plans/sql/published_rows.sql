-- uses: published_fields, published_files
-- The good rows of the accepted files, with null in the columns of other outputs.
WITH cells AS (
    SELECT file_name, line_no, output_date, output_name, unnest(header) AS name,
           unnest(list_transform(fields, lambda f: nullif(nullif(f, ''), 'NA'))) AS value
    FROM published_fields JOIN published_files USING (file_name)
    WHERE verdict = 'accepted' AND NOT is_header AND len(fields) = len(header)
), judged AS (
    SELECT *, regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS is_number,
           CASE WHEN name IN ('co_circ', 'nm_circ') THEN true
                WHEN name IN ('entite_politique', 'parti_origine') THEN value IS NOT NULL
                WHEN name LIKE 'date%' THEN value = output_date::VARCHAR
                WHEN name LIKE 'pct%'
                    THEN value IS NULL OR is_number AND isfinite(try_cast(value AS DOUBLE))
                WHEN name LIKE '%cumulatif%'
                    THEN value IS NULL OR is_number AND try_cast(value AS DECIMAL(28, 2)) NOT NULL
                WHEN NOT regexp_full_match(value, '[0-9]+') THEN false
                WHEN name = 'annee_financiere' THEN try_cast(value AS INT) IS NOT NULL
                ELSE try_cast(value AS BIGINT) IS NOT NULL END AS is_valid
    FROM cells
), valid AS (
    SELECT file_name, line_no, output_date, output_name, map(list(name), list(value)) AS cell
    FROM judged
    GROUP BY ALL
    HAVING bool_and(coalesce(is_valid, false))
)
SELECT file_name, output_date, output_name,
       cell['entite_politique'] AS entite_politique, cell['parti_origine'] AS parti_origine,
       cell['co_circ'] AS co_circ, cell['nm_circ'] AS nm_circ,
       cell['montant_cumulatif']::DECIMAL(28, 2) AS montant_cumulatif,
       cell['donateurs']::BIGINT AS donateurs,
       cell['anciens_donateurs']::BIGINT AS anciens_donateurs,
       cell['nouveaux_donateurs']::BIGINT AS nouveaux_donateurs,
       cell['cumulatif_anciens']::DECIMAL(28, 2) AS cumulatif_anciens,
       cell['cumulatif_nouveaux']::DECIMAL(28, 2) AS cumulatif_nouveaux,
       cell['n']::BIGINT AS n,
       cell['transfuges_entrants']::BIGINT AS transfuges_entrants,
       cell['transfuges_sortants']::BIGINT AS transfuges_sortants
FROM valid
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, entite_politique, parti_origine,
                                                  co_circ, nm_circ)
