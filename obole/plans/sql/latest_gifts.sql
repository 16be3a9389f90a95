-- uses: clean_contributions
SELECT *
FROM clean_contributions
WHERE snapshot_date = (SELECT max(snapshot_date) FROM contributions)
