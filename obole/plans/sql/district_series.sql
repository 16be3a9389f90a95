-- uses: district_totals
SELECT dense_rank() OVER (ORDER BY entite_politique, co_circ, nm_circ) AS series, *
FROM district_totals
