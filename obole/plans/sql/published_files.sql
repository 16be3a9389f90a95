-- uses: published_fields
WITH totals AS (
    SELECT ['entite_politique', 'annee_financiere', 'montant_cumulatif', 'donateurs',
            'anciens_donateurs', 'nouveaux_donateurs', 'cumulatif_anciens', 'cumulatif_nouveaux',
            'pct_nouveaux_donateurs', 'pct_cumulatif_nouveaux', 'date_cumulatif'] AS names
), outputs(output_name, names) AS (
    SELECT 'cumulatif', names FROM totals
    UNION ALL SELECT 'cumulatif_circ', names || ['co_circ', 'nm_circ'] FROM totals
    UNION ALL SELECT 'transfuges_od', ['entite_politique', 'parti_origine', 'n', 'date']
    UNION ALL SELECT 'transfuges_summary',
                     ['entite_politique', 'transfuges_entrants', 'transfuges_sortants', 'date']
), files AS (
    SELECT file_name, any_value(fields) FILTER (is_header) AS header, count(*) - 1 AS n_lines,
           if(regexp_matches(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND file_name[:4] != '0000',
              try_cast(file_name[:10] AS DATE), NULL) AS night
    FROM published_fields
    GROUP BY file_name
)
SELECT file_name, if(output_name IS NOT NULL, night, NULL) AS output_date, output_name,
       CASE WHEN output_name IS NULL THEN 'bad_name'
            WHEN list_sort(header) = list_sort(names) THEN 'accepted'
            ELSE 'bad_header' END AS verdict,
       n_lines, header
FROM files LEFT JOIN outputs ON night IS NOT NULL AND file_name[11:] = '_' || output_name || '.csv'
