-- uses: latest_gifts
-- Each donor gets a number, so that later joins need not spell out that null equals null.
SELECT dense_rank() OVER (ORDER BY nom_prenom, code_postal) AS donor,
       nom_prenom, code_postal, entite_politique, party_code, annee_financiere,
       coalesce(sum(montant_total), 0)::DECIMAL(28, 2) AS amount,
       count(montant_total) AS n_amounts
FROM latest_gifts
WHERE annee_financiere IS NOT NULL
GROUP BY nom_prenom, code_postal, entite_politique, party_code, annee_financiere
