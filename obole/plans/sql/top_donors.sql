-- uses: donor_party_years
SELECT entite_politique, annee_financiere,
       (row_number() OVER (party_year ORDER BY amount DESC, nom_prenom NULLS LAST,
                                               code_postal NULLS LAST))::INT AS donor_rank,
       nom_prenom, code_postal, amount, n_amounts AS n_rows,
       amount::DOUBLE / nullif(sum(amount) OVER party_year, 0) AS amount_share
FROM donor_party_years
WHERE n_amounts > 0
WINDOW party_year AS (PARTITION BY entite_politique, annee_financiere)
QUALIFY donor_rank <= 10
