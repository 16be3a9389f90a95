-- uses: download_rows, validate_downloads
WITH typed AS (
    WITH contributions AS (SELECT * FROM download_rows)
    SELECT raw.download_id, montant_total,
           entite_politique IS NOT NULL AND raw.type_dentite_politique = 'Parti' AS kept
    FROM ({{typed_contributions}})
)
SELECT v.download_id, snapshot_date, n_lines,
       n_lines - count(t.download_id) AS n_malformed,
       count(t.download_id) - count(*) FILTER (kept) AS n_dropped,
       count(*) FILTER (kept) AS n_kept,
       coalesce(sum(montant_total) FILTER (kept), 0)::DECIMAL(28, 2) AS amount
FROM validate_downloads v LEFT JOIN typed t ON t.download_id = v.download_id
WHERE verdict IN ('accepted', 'superseded')
GROUP BY v.download_id, snapshot_date, n_lines
