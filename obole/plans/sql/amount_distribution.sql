-- uses: donor_party_years
WITH ranked AS (
    SELECT entite_politique, annee_financiere, amount, count(*) OVER party_year AS n,
           row_number() OVER (party_year ORDER BY amount) AS place
    FROM donor_party_years
    WHERE amount > 0
    WINDOW party_year AS (PARTITION BY entite_politique, annee_financiere)
)
SELECT entite_politique, annee_financiere, n AS n_donors,
       min(amount) FILTER (2 * place >= n) AS median_total,
       min(amount) FILTER (10 * place >= 9 * n) AS p90_total,
       sum((2 * place - n - 1) * amount)::DOUBLE / (n * sum(amount)::DOUBLE) AS gini
FROM ranked
GROUP BY entite_politique, annee_financiere, n
