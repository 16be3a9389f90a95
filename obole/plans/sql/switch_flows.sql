-- uses: switchers
SELECT entite_politique, parti_origine, count(*) AS n, snapshot_date AS date
FROM switchers
GROUP BY ALL
