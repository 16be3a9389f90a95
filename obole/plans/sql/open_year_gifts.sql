-- uses: clean_contributions, open_years, returning_donors
SELECT c.*, coalesce(r.ancien_donateur, 0) AS seen
FROM clean_contributions c
JOIN open_years y ON y.snapshot_date = c.snapshot_date AND y.open_year = c.annee_financiere
LEFT JOIN returning_donors r
    ON r.snapshot_date = c.snapshot_date
   AND r.entite_politique = c.entite_politique
   AND r.nom_prenom IS NOT DISTINCT FROM c.nom_prenom
   AND r.code_postal IS NOT DISTINCT FROM c.code_postal
