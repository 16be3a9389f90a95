-- uses: switchers
SELECT destination,
       count(*) FILTER (o.party_code = 'ABO') AS abo,
       count(*) FILTER (o.party_code = 'EC') AS ec,
       count(*) FILTER (o.party_code = 'MCO') AS mco,
       count(*) FILTER (o.party_code = 'PRO') AS pro,
       count(*) FILTER (o.party_code = 'UV') AS uv,
       count(*) AS total_arrivees
FROM switchers s
JOIN parties o ON o.entite_politique = s.parti_origine
JOIN parties d ON d.entite_politique = s.entite_politique,
     unnest([d.party_code, 'Total départs']) labels(destination)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM switchers)
GROUP BY destination
