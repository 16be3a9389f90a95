-- uses: donor_party_years
WITH sizes AS (
    SELECT annee_financiere, entite_politique, count(*) AS donors
    FROM donor_party_years
    GROUP BY ALL
), shared AS (
    SELECT annee_financiere, a.entite_politique AS party_a, b.entite_politique AS party_b,
           count(*) AS donors
    FROM donor_party_years a JOIN donor_party_years b USING (donor, annee_financiere)
    GROUP BY ALL
)
SELECT a.annee_financiere, a.entite_politique AS party_a, b.entite_politique AS party_b,
       a.donors AS donors_a, b.donors AS donors_b, coalesce(s.donors, 0) AS donors_both,
       donors_both / (donors_a + donors_b - donors_both) AS jaccard
FROM sizes a
JOIN sizes b ON b.annee_financiere = a.annee_financiere AND a.entite_politique < b.entite_politique
LEFT JOIN shared s
    ON s.annee_financiere = a.annee_financiere
   AND s.party_a = a.entite_politique
   AND s.party_b = b.entite_politique
