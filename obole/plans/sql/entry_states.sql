-- uses: clean_contributions
SELECT dense_rank() OVER (ORDER BY nom_prenom, code_postal, annee_financiere, entite_politique)
           AS entry,
       snapshot_date, nom_prenom, code_postal, annee_financiere, entite_politique,
       count(*) AS n_rows, coalesce(sum(montant_total), 0)::DECIMAL(28, 2) AS amount
FROM clean_contributions
GROUP BY snapshot_date, nom_prenom, code_postal, annee_financiere, entite_politique
