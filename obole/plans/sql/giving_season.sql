WITH gifts AS (
    WITH contributions AS (SELECT * FROM monthly_contributions)
    SELECT * FROM ({{clean_contributions}})
), totals AS (
    SELECT entite_politique, annee_financiere, snapshot_date,
           coalesce(sum(montant_total), 0)::DOUBLE AS amount
    FROM gifts
    GROUP BY ALL
), closed AS (
    SELECT entite_politique, annee_financiere, arg_max(amount, snapshot_date) AS final_amount
    FROM totals
    GROUP BY entite_politique, annee_financiere
    HAVING year(max(snapshot_date)) > annee_financiere AND final_amount > 0
), reached AS (
    SELECT entite_politique, annee_financiere, month(snapshot_date)::INT AS month,
           arg_max(amount / final_amount, snapshot_date) AS part
    FROM totals JOIN closed USING (entite_politique, annee_financiere)
    WHERE year(snapshot_date) = annee_financiere
    GROUP BY ALL
)
SELECT entite_politique, month, count(*) AS n_years, median(part) AS usual_share,
       min(part) AS lowest_share, max(part) AS highest_share
FROM reached
GROUP BY ALL
