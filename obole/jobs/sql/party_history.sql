-- uses: party_totals
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY entite_politique ORDER BY date_cumulatif) AS place
    FROM party_totals
)
SELECT row_number() OVER (ORDER BY t.date_cumulatif DESC, t.entite_politique) AS row_no,
       t.* EXCLUDE (place),
       (t.montant_cumulatif - d.montant_cumulatif)::DECIMAL(28, 2) AS diff_hier,
       (t.montant_cumulatif - w.montant_cumulatif)::DECIMAL(28, 2) AS diff_semaine
FROM placed t
LEFT JOIN placed d
    ON d.entite_politique = t.entite_politique
   AND d.place = t.place - 1 AND d.date_cumulatif = t.date_cumulatif - 1
LEFT JOIN placed w
    ON w.entite_politique = t.entite_politique
   AND w.place = t.place - 7 AND w.date_cumulatif = t.date_cumulatif - 7
