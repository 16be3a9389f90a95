-- uses: entry_states, snapshot_calendar
-- Each entry's state on a date beside its state on the date before.
WITH earlier AS (
    SELECT s.* REPLACE (next_date AS snapshot_date)
    FROM entry_states s JOIN snapshot_calendar USING (snapshot_date)
)
SELECT snapshot_date,
       coalesce(n.nom_prenom, o.nom_prenom) AS nom_prenom,
       coalesce(n.code_postal, o.code_postal) AS code_postal,
       coalesce(n.annee_financiere, o.annee_financiere) AS annee_financiere,
       coalesce(n.entite_politique, o.entite_politique) AS entite_politique,
       previous_date,
       CASE WHEN o.n_rows IS NULL THEN 'added'
            WHEN n.n_rows IS NULL THEN 'removed'
            WHEN o.n_rows <> n.n_rows OR o.amount <> n.amount THEN 'changed' END AS change_kind,
       o.n_rows AS old_rows, o.amount AS old_amount, n.n_rows AS new_rows, n.amount AS new_amount
FROM entry_states n
FULL JOIN earlier o USING (entry, snapshot_date)
JOIN snapshot_calendar USING (snapshot_date)
WHERE previous_date IS NOT NULL
