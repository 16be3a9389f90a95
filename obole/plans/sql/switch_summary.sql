-- uses: switchers
SELECT p.entite_politique,
       count(*) FILTER (s.entite_politique = p.entite_politique) AS transfuges_entrants,
       count(*) FILTER (s.parti_origine = p.entite_politique) AS transfuges_sortants,
       s.snapshot_date AS date
FROM switchers s JOIN parties p ON p.entite_politique IN (s.entite_politique, s.parti_origine)
GROUP BY p.entite_politique, s.snapshot_date
