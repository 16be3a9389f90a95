-- uses: party_combinations
SELECT (row_number() OVER (ORDER BY annee_financiere DESC NULLS LAST, count(*) DESC, paires))::INT
           AS row_no,
       annee_financiere, paires, count(*) AS n
FROM party_combinations
GROUP BY annee_financiere, paires
QUALIFY row_no <= 100
