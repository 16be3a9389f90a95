-- uses: district_series
WITH grid AS (
    SELECT series, entite_politique, co_circ, nm_circ,
           unnest(generate_series(min(date_cumulatif),
                                  (SELECT max(date_cumulatif) FROM district_series),
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM district_series
    GROUP BY series, entite_politique, co_circ, nm_circ
), filled AS (
    SELECT g.series, calendar_date, g.entite_politique, g.co_circ, g.nm_circ,
           n.date_cumulatif AS source_date, n.annee_financiere,
           if(t.series IS NULL, 0, t.montant_cumulatif) AS montant_cumulatif,
           coalesce(t.donateurs, 0) AS donateurs
    FROM grid g
    ASOF JOIN (SELECT DISTINCT date_cumulatif, annee_financiere FROM district_series) n
        ON calendar_date >= n.date_cumulatif
    LEFT JOIN district_series t ON t.series = g.series AND t.date_cumulatif = n.date_cumulatif
)
SELECT b.* EXCLUDE (series),
       (b.montant_cumulatif - a.montant_cumulatif)::DECIMAL(28, 2) AS week_change
FROM filled b
LEFT JOIN filled a
    ON a.series = b.series
   AND a.calendar_date = b.calendar_date - 7
   AND a.annee_financiere = b.annee_financiere
