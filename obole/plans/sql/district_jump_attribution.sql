-- uses: entry_comparisons, open_years, district_lookup
SELECT snapshot_date, entite_politique, annee_financiere, co_circ, nm_circ,
       count(*) FILTER (change_kind = 'added') AS n_added,
       sum(if(change_kind = 'added', new_amount, 0))::DECIMAL(28, 2) AS added_amount,
       sum(greatest(new_amount - old_amount, 0))::DECIMAL(28, 2) AS raised_amount,
       sum(greatest(old_amount - new_amount, 0))::DECIMAL(28, 2) AS lowered_amount,
       count(*) FILTER (change_kind = 'removed') AS n_removed,
       sum(if(change_kind = 'removed', old_amount, 0))::DECIMAL(28, 2) AS removed_amount,
       (added_amount + raised_amount - lowered_amount - removed_amount)::DECIMAL(28, 2)
           AS net_change
FROM entry_comparisons c
JOIN open_years USING (snapshot_date)
LEFT JOIN district_lookup d ON d.code_postal IS NOT DISTINCT FROM c.code_postal
WHERE annee_financiere = open_year AND old_amount IS DISTINCT FROM new_amount
GROUP BY snapshot_date, entite_politique, annee_financiere, co_circ, nm_circ
