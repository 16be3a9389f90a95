-- uses: latest_gifts, multi_party_years
SELECT g.*, y.n
FROM latest_gifts g
JOIN multi_party_years y
    ON y.nom_prenom IS NOT DISTINCT FROM g.nom_prenom
   AND y.code_postal IS NOT DISTINCT FROM g.code_postal
   AND y.annee_financiere IS NOT DISTINCT FROM g.annee_financiere
