-- uses: switch_summary
SELECT row_number() OVER (ORDER BY date DESC, entite_politique) AS row_no, * FROM switch_summary
