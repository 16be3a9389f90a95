-- uses: donor_party_years
WITH records AS (
    SELECT entite_politique, annee_financiere,
           lag(annee_financiere) OVER by_year AS earlier,
           lead(annee_financiere) OVER by_year AS later
    FROM donor_party_years
    WINDOW by_year AS (PARTITION BY donor, entite_politique ORDER BY annee_financiere)
), stages AS (
    SELECT entite_politique, annee_financiere,
           CASE WHEN earlier IS NULL THEN 'new'
                WHEN earlier = annee_financiere - 1 THEN 'retained'
                ELSE 'regained' END AS stage
    FROM records
    UNION ALL
    SELECT entite_politique, annee_financiere + 1, 'lapsed'
    FROM records
    WHERE later IS DISTINCT FROM annee_financiere + 1
      AND annee_financiere < (SELECT max(annee_financiere) FROM records)
)
SELECT entite_politique, annee_financiere,
       count(*) FILTER (stage = 'new') AS n_new,
       count(*) FILTER (stage = 'retained') AS n_retained,
       count(*) FILTER (stage = 'regained') AS n_regained,
       count(*) FILTER (stage = 'lapsed') AS n_lapsed
FROM stages
GROUP BY entite_politique, annee_financiere
