-- uses: merged_archive
SELECT snapshot_date, download_id, count(*) AS n_rows,
       count(DISTINCT (nullif(nullif(nom_prenom, ''), 'NA'), nullif(nullif(code_postal, ''), 'NA')))
           AS n_donors,
       download_id IS NOT NULL AND snapshot_date IN (SELECT snapshot_date FROM contributions)
           AS replaced
FROM merged_archive
GROUP BY snapshot_date, download_id
