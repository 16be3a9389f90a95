-- uses: open_year_gifts, district_lookup
SELECT * EXCLUDE (readable) FROM (
    SELECT count(*) = count(montant_total) AS readable,
           entite_politique, annee_financiere, co_circ, nm_circ,
           if(readable, sum(montant_total), NULL)::DECIMAL(28, 2) AS montant_cumulatif,
           count(*) AS donateurs,
           count(*) FILTER (seen = 1) AS anciens_donateurs,
           count(*) FILTER (seen = 0) AS nouveaux_donateurs,
           if(readable, sum(if(seen = 1, montant_total, 0)), NULL)::DECIMAL(28, 2)
               AS cumulatif_anciens,
           if(readable, sum(if(seen = 0, montant_total, 0)), NULL)::DECIMAL(28, 2)
               AS cumulatif_nouveaux,
           nouveaux_donateurs / donateurs AS pct_nouveaux_donateurs,
           cumulatif_nouveaux::DOUBLE / nullif(montant_cumulatif, 0) AS pct_cumulatif_nouveaux,
           snapshot_date AS date_cumulatif
    FROM open_year_gifts g
    LEFT JOIN district_lookup d ON d.code_postal IS NOT DISTINCT FROM g.code_postal
    GROUP BY snapshot_date, entite_politique, annee_financiere, co_circ, nm_circ
)
