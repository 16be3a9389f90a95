-- uses: entry_comparisons, open_years
SELECT c.snapshot_date, entite_politique, annee_financiere, previous_date,
       coalesce(sum(new_amount), 0)::DECIMAL(28, 2) AS amount,
       sum(coalesce(new_rows, 0) - coalesce(old_rows, 0))::BIGINT AS row_change,
       sum(coalesce(new_amount, 0) - coalesce(old_amount, 0))::DECIMAL(28, 2) AS amount_change
FROM entry_comparisons c JOIN open_years y ON y.snapshot_date = c.previous_date
WHERE annee_financiere < open_year
GROUP BY c.snapshot_date, entite_politique, annee_financiere, previous_date
HAVING row_change <> 0 OR amount_change <> 0
