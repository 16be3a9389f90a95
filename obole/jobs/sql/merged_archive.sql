-- uses: parse_extracts, validate_downloads
SELECT * EXCLUDE (line_no) FROM parse_extracts
UNION ALL BY NAME
SELECT * FROM contributions
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM validate_downloads WHERE verdict = 'accepted')
