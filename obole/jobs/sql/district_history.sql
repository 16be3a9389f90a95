-- uses: district_totals
WITH placed AS (
    SELECT *, dense_rank() OVER (ORDER BY entite_politique, nm_circ) AS series,
           row_number() OVER (PARTITION BY entite_politique, nm_circ
                              ORDER BY date_cumulatif, co_circ NULLS LAST) AS place
    FROM district_totals
)
SELECT row_number() OVER (ORDER BY t.date_cumulatif DESC, t.entite_politique,
                                   t.nm_circ NULLS LAST, t.co_circ NULLS LAST) AS row_no,
       t.* EXCLUDE (series, place),
       (t.montant_cumulatif - d.montant_cumulatif)::DECIMAL(28, 2) AS diff_hier,
       (t.montant_cumulatif - w.montant_cumulatif)::DECIMAL(28, 2) AS diff_semaine
FROM placed t
LEFT JOIN placed d
    ON d.series = t.series AND d.place = t.place - 1 AND d.date_cumulatif = t.date_cumulatif - 1
LEFT JOIN placed w
    ON w.series = t.series AND w.place = t.place - 7 AND w.date_cumulatif = t.date_cumulatif - 7
