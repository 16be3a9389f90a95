-- uses: asof_comparison
SELECT * FROM asof_comparison QUALIFY date_cumulatif = max(date_cumulatif) OVER ()
