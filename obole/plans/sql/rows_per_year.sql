-- uses: latest_gifts
SELECT annee_financiere, count(*) AS n FROM latest_gifts GROUP BY ALL
