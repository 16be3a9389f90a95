-- uses: district_totals
WITH last_two AS (
    SELECT * FROM district_totals QUALIFY dense_rank() OVER (ORDER BY date_cumulatif DESC) <= 2
), moved AS (
    SELECT *,
           (montant_cumulatif - lag(montant_cumulatif) OVER series)::DECIMAL(28, 2) AS diff_hier
    FROM last_two
    WINDOW series AS (PARTITION BY entite_politique, nm_circ
                      ORDER BY date_cumulatif, co_circ NULLS LAST)
)
SELECT row_number() OVER (ORDER BY diff_hier DESC NULLS LAST, entite_politique,
                                   nm_circ NULLS LAST, co_circ NULLS LAST) AS row_no, *
FROM moved
WHERE date_cumulatif = (SELECT max(date_cumulatif) FROM moved)
