-- uses: district_totals
WITH points AS (
    SELECT entite_politique, co_circ, nm_circ, montant_cumulatif AS y,
           date_cumulatif - (SELECT max(date_cumulatif) FROM district_totals) AS x
    FROM district_totals
    WHERE annee_financiere = (SELECT arg_max(annee_financiere, date_cumulatif) FROM district_totals)
      AND montant_cumulatif IS NOT NULL
)
SELECT entite_politique, co_circ, nm_circ, count(*)::INT AS n_points,
       regr_intercept(y, x) AS fitted_amount,
       regr_intercept(y, x) + 7 * regr_slope(y, x) AS forecast_amount
FROM points
GROUP BY entite_politique, co_circ, nm_circ
HAVING count(*) >= 3
