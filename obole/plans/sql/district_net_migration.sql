-- uses: switchers, district_lookup
SELECT snapshot_date, co_circ, nm_circ, p.entite_politique,
       count(*) FILTER (s.entite_politique = p.entite_politique) AS arrivees,
       count(*) FILTER (s.parti_origine = p.entite_politique) AS departs,
       arrivees - departs AS solde
FROM switchers s
JOIN parties p ON p.entite_politique IN (s.entite_politique, s.parti_origine)
LEFT JOIN district_lookup d ON d.code_postal IS NOT DISTINCT FROM s.code_postal
GROUP BY snapshot_date, co_circ, nm_circ, p.entite_politique
