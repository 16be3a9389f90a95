-- uses: latest_gifts
SELECT nom_prenom, code_postal, annee_financiere, count(DISTINCT entite_politique) AS n
FROM latest_gifts
WHERE montant_total >= 50
GROUP BY ALL
HAVING n >= 2
