-- uses: donor_party_years
WITH members AS (
    SELECT donor, entite_politique, min(annee_financiere) AS cohort_year
    FROM donor_party_years
    GROUP BY ALL
), sizes AS (
    SELECT entite_politique, cohort_year, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT entite_politique, cohort_year, annee_financiere, count(*) AS n_donors, cohort_size,
       count(*) / cohort_size AS retention, sum(amount)::DECIMAL(28, 2) AS amount
FROM donor_party_years
JOIN members USING (donor, entite_politique)
JOIN sizes USING (entite_politique, cohort_year)
GROUP BY entite_politique, cohort_year, annee_financiere, cohort_size
