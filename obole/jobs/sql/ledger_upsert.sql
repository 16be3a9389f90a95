-- uses: entry_states
SELECT nom_prenom, code_postal, annee_financiere, entite_politique,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS n_snapshots,
       arg_min(amount, snapshot_date) AS first_amount,
       arg_max(n_rows, snapshot_date) AS n_rows, arg_max(amount, snapshot_date) AS amount,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM contributions) AS is_current
FROM entry_states
GROUP BY nom_prenom, code_postal, annee_financiere, entite_politique
