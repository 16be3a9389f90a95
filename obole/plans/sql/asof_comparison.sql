-- uses: party_totals
WITH baselines AS (
    SELECT day,
           (SELECT max(date_cumulatif) FROM party_totals WHERE date_cumulatif < day) AS previous,
           coalesce((SELECT max(date_cumulatif) FROM party_totals WHERE date_cumulatif <= day - 7),
                    (SELECT min(date_cumulatif) FROM party_totals)) AS week_old
    FROM (SELECT DISTINCT date_cumulatif AS day FROM party_totals)
)
SELECT t.date_cumulatif, t.entite_politique,
       round_even(t.montant_cumulatif, 0)::BIGINT AS montant_cumulatif,
       round_even(t.montant_cumulatif - p.montant_cumulatif, 0)::BIGINT AS diff_hier,
       (day - previous)::INT AS jours_hier,
       round_even(t.montant_cumulatif - w.montant_cumulatif, 0)::BIGINT AS diff_lastweek,
       (day - week_old)::INT AS jours_lastweek
FROM party_totals t
JOIN baselines ON day = t.date_cumulatif
LEFT JOIN party_totals p ON p.date_cumulatif = previous AND p.entite_politique = t.entite_politique
LEFT JOIN party_totals w ON w.date_cumulatif = week_old AND w.entite_politique = t.entite_politique
