-- uses: district_history
WITH quoted AS (
    SELECT *,
           list_transform(
               [entite_politique, annee_financiere::TEXT, co_circ, nm_circ, montant_cumulatif::TEXT,
                donateurs::TEXT, anciens_donateurs::TEXT, nouveaux_donateurs::TEXT,
                cumulatif_anciens::TEXT, cumulatif_nouveaux::TEXT,
                date_cumulatif::TEXT, diff_hier::TEXT, diff_semaine::TEXT],
               lambda cell: if(regexp_matches(cell, '[,"\r\n]'),
                               '"' || replace(cell, '"', '""') || '"',
                               coalesce(cell, 'NA'))) AS cells
    FROM district_history
)
SELECT row_no, array_to_string(cells[:10], ',') AS leading_fields,
       pct_nouveaux_donateurs, pct_cumulatif_nouveaux,
       array_to_string(cells[11:], ',') AS trailing_fields
FROM quoted
