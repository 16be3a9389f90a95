-- uses: entry_states, snapshot_calendar
WITH islands AS (
    SELECT *,
           night_no - row_number() OVER (PARTITION BY entry, n_rows, amount ORDER BY night_no)
               AS island
    FROM entry_states JOIN snapshot_calendar USING (snapshot_date)
)
SELECT nom_prenom, code_postal, annee_financiere, entite_politique,
       min(snapshot_date) AS valid_from, arg_max_null(next_date, snapshot_date) AS valid_to,
       (row_number() OVER (PARTITION BY entry ORDER BY min(snapshot_date)))::INT AS version_no,
       n_rows, amount
FROM islands
GROUP BY entry, nom_prenom, code_postal, annee_financiere, entite_politique, n_rows, amount, island
