WITH nights AS (
    SELECT snapshot_date, count(*) AS n_rows FROM contributions GROUP BY ALL
), checked AS (
    SELECT snapshot_date,
           (4 - count(file_name))::INT AS n_missing,
           count(*) FILTER (file_name = snapshot_date || '_cumulatif.csv') > 0 AS has_totals,
           n_rows
    FROM nights
    LEFT JOIN output_files
        ON file_name[:10] = snapshot_date::TEXT
       AND file_name[11:] IN ('_cumulatif.csv', '_cumulatif_circ.csv', '_transfuges_od.csv',
                              '_transfuges_summary.csv')
    GROUP BY snapshot_date, n_rows
)
SELECT snapshot_date, n_missing, has_totals,
       EXISTS (SELECT * FROM checked l WHERE l.snapshot_date > c.snapshot_date AND l.n_missing = 0)
           AS is_late,
       n_rows
FROM checked c
WHERE n_missing > 0
