-- uses: normalize_headers
WITH checked AS (
    SELECT download_id, fetched_at, http_status,
           CASE WHEN regexp_full_match(file_name, '\d{4}-\d\d-\d\dcontributions\.csv')
                 AND file_name NOT LIKE '0000%'
                THEN try_cast(file_name[:10] AS DATE) END AS snapshot_date,
           (SELECT count(*) FROM download_lines l WHERE l.download_id = d.download_id) AS n_lines,
           (SELECT count(*) FROM normalize_headers h
            WHERE h.download_id = d.download_id
              AND column_name IN ('nom_prenom', 'code_postal', 'annee_financiere',
                                  'entite_politique', 'type_dentite_politique', 'montant_total'))
               AS n_required
    FROM downloads d
), faulted AS (
    SELECT *,
           CASE WHEN snapshot_date IS NULL THEN 'bad_name'
                WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'bad_status'
                WHEN n_required < 6 THEN 'bad_header'
                WHEN n_lines = 0 THEN 'no_lines' END AS fault
    FROM checked
)
SELECT download_id, snapshot_date, n_lines,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (SELECT * FROM faulted o
                         WHERE o.fault IS NULL AND o.snapshot_date = f.snapshot_date
                           AND (o.fetched_at, o.download_id) > (f.fetched_at, f.download_id))
            THEN 'superseded'
            ELSE 'accepted' END AS verdict
FROM faulted f
