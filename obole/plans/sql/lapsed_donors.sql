-- uses: donor_party_years
WITH records AS (
    SELECT *, max(annee_financiere) OVER () - annee_financiere AS years_back,
           row_number() OVER (PARTITION BY donor, entite_politique ORDER BY annee_financiere)
               AS years_given
    FROM donor_party_years
), runs AS (
    SELECT *,
           count(*) OVER (PARTITION BY donor, entite_politique, annee_financiere - years_given)
               AS run_length
    FROM records
)
SELECT nom_prenom, code_postal, entite_politique, amount AS last_amount,
       years_given::INT AS years_given, run_length::INT AS streak_years,
       donor IN (SELECT donor FROM records WHERE years_back = 0) AS gives_elsewhere
FROM runs
ANTI JOIN (SELECT * FROM records WHERE years_back = 0) USING (donor, entite_politique)
WHERE years_back = 1
