-- uses: snapshot_changes
WITH matches AS (
    SELECT snapshot_date, nom_prenom, r.code_postal AS old_code, a.code_postal AS new_code,
           a.new_amount
    FROM snapshot_changes r
    JOIN snapshot_changes a USING (snapshot_date, nom_prenom, entite_politique)
    WHERE r.change_kind = 'removed' AND a.change_kind = 'added'
      AND r.annee_financiere IS NOT DISTINCT FROM a.annee_financiere
      AND r.old_rows = a.new_rows AND r.old_amount = a.new_amount
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, nom_prenom, entite_politique,
                                        a.annee_financiere, a.new_rows, a.new_amount) = 1
)
SELECT snapshot_date, nom_prenom, old_code, new_code, count(*) AS n_entries,
       sum(new_amount)::DECIMAL(28, 2) AS amount
FROM matches
GROUP BY ALL
