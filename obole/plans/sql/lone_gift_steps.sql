-- uses: clean_contributions
-- The donors with exactly one row in each of two consecutive years.
WITH lone AS (
    SELECT * FROM clean_contributions
    QUALIFY count(*) OVER (
        PARTITION BY snapshot_date, nom_prenom, code_postal, annee_financiere) = 1
)
SELECT b.snapshot_date, b.nom_prenom, b.code_postal, b.annee_financiere, b.entite_politique,
       a.entite_politique AS parti_origine
FROM lone a
JOIN lone b
    ON b.snapshot_date = a.snapshot_date
   AND b.annee_financiere = a.annee_financiere + 1
   AND b.nom_prenom IS NOT DISTINCT FROM a.nom_prenom
   AND b.code_postal IS NOT DISTINCT FROM a.code_postal
