-- uses: download_fields, normalize_headers, validate_downloads
-- The well-formed lines of all downloads, with each download's verdict.
WITH layouts AS (
    SELECT download_id, list(column_name ORDER BY field_no) AS names
    FROM normalize_headers
    GROUP BY ALL
), records AS (
    SELECT download_id, line_no, names,
           list_transform(fields, lambda f: nullif(nullif(f, ''), 'NA')) AS cells
    FROM download_fields JOIN layouts USING (download_id)
    WHERE line_no IS NOT NULL AND len(fields) = len(names)
)
SELECT download_id, line_no, snapshot_date,
       cells[list_position(names, 'nom_prenom')] AS nom_prenom,
       cells[list_position(names, 'code_postal')] AS code_postal,
       cells[list_position(names, 'annee_financiere')] AS annee_financiere,
       cells[list_position(names, 'entite_politique')] AS entite_politique,
       cells[list_position(names, 'type_dentite_politique')] AS type_dentite_politique,
       cells[list_position(names, 'montant_total')] AS montant_total,
       verdict
FROM records JOIN validate_downloads USING (download_id)
