-- uses: published_files, published_rows
SELECT f.* EXCLUDE (header),
       (SELECT count(*) FROM published_rows r WHERE r.file_name = f.file_name) AS n_rows
FROM published_files f
