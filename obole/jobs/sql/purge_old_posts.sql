SELECT id_str, year(created_at)::INT AS created_year, count(*) AS n_rows
FROM posts
WHERE created_at < TIMESTAMP '2023-01-01'
GROUP BY ALL
