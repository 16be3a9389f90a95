-- uses: clean_contributions
SELECT nom_prenom, code_postal, entite_politique,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       min(annee_financiere) AS first_year, max(annee_financiere) AS last_year
FROM clean_contributions
GROUP BY ALL
