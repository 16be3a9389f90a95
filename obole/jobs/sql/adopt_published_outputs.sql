-- uses: published_files, published_rows
WITH compared AS (
    SELECT output_date, output_name[:9] AS family
    FROM published_files
    WHERE verdict = 'accepted' AND output_date NOT IN (SELECT snapshot_date FROM contributions)
    GROUP BY ALL
    HAVING count(*) = 2
), figures(output_date, output_name, entite_politique, measure, value) AS (
    SELECT output_date, output_name, entite_politique,
           unnest(['montant_cumulatif', 'donateurs', 'anciens_donateurs', 'nouveaux_donateurs',
                   'cumulatif_anciens', 'cumulatif_nouveaux']),
           unnest([montant_cumulatif, donateurs, anciens_donateurs, nouveaux_donateurs,
                   cumulatif_anciens, cumulatif_nouveaux])
    FROM published_rows WHERE output_name LIKE 'cumulatif%'
    UNION ALL
    SELECT output_date, output_name,
           unnest([entite_politique, coalesce(parti_origine, entite_politique)]),
           unnest(['transfuges_entrants', 'transfuges_sortants']),
           unnest([coalesce(n, transfuges_entrants), coalesce(n, transfuges_sortants)])
    FROM published_rows WHERE output_name LIKE 'transfuges%'
), sided AS (
    SELECT f.*, output_name IN ('cumulatif', 'transfuges_summary') AS is_summary
    FROM figures f JOIN compared c ON c.output_date = f.output_date AND family = output_name[:9]
)
SELECT output_date, entite_politique, measure,
       if(bool_or(is_summary AND value IS NULL), NULL,
          sum(if(is_summary, value, 0)))::DECIMAL(38, 2) AS summary_value,
       if(bool_or(NOT is_summary AND value IS NULL), NULL,
          sum(if(is_summary, 0, value)))::DECIMAL(38, 2) AS detail_value,
       bool_or(is_summary) AS in_summary
FROM sided
GROUP BY ALL
HAVING summary_value IS DISTINCT FROM detail_value
