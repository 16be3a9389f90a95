-- uses: postal_lines
SELECT * EXCLUDE (line_no)
FROM postal_lines
WHERE line_no IN (SELECT min(line_no) FROM postal_lines GROUP BY code_postal)
