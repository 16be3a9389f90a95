-- uses: lone_gift_steps
SELECT annee_financiere, parti_origine, entite_politique, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY annee_financiere, parti_origine) AS origin_share
FROM lone_gift_steps
WHERE snapshot_date = (SELECT max(snapshot_date) FROM contributions)
GROUP BY annee_financiere, parti_origine, entite_politique
