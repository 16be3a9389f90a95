-- uses: enriched_contributions
WITH daily AS (
    SELECT snapshot_date, entite_politique, annee_financiere, co_circ,
           coalesce(sum(montant_total), 0)::DECIMAL(28, 2) AS amount
    FROM enriched_contributions
    GROUP BY ALL
)
SELECT date_trunc('week', snapshot_date)::DATE AS week_start,
       entite_politique, annee_financiere, co_circ, count(*)::INT AS n_snapshots,
       arg_min(amount, snapshot_date) AS opening_amount,
       arg_max(amount, snapshot_date) AS closing_amount,
       max(amount) AS peak_amount
FROM daily
GROUP BY ALL
