-- uses: clean_contributions, open_years
SELECT DISTINCT snapshot_date, nom_prenom, code_postal, entite_politique, 1 AS ancien_donateur
FROM clean_contributions JOIN open_years USING (snapshot_date)
WHERE annee_financiere < open_year
