-- uses: clean_contributions
SELECT snapshot_date, max(annee_financiere) AS open_year
FROM clean_contributions
GROUP BY ALL
