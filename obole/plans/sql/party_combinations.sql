-- uses: multi_party_gifts
SELECT nom_prenom, code_postal, annee_financiere,
       string_agg(party_code, '-' ORDER BY party_code) AS paires
FROM multi_party_gifts
GROUP BY ALL
