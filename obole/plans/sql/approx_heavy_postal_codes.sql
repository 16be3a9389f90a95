-- uses: clean_contributions
SELECT snapshot_date, code_postal,
       (sum(count(*)) OVER (PARTITION BY snapshot_date))::BIGINT AS total_rows,
       count(*) AS rows_estimate
FROM clean_contributions
WHERE code_postal IS NOT NULL
GROUP BY snapshot_date, code_postal
QUALIFY 500 * rows_estimate >= total_rows
