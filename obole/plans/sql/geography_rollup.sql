-- uses: latest_gifts, district_lookup
SELECT entite_politique, annee_financiere, geo_level,
       CASE WHEN depth >= 1 THEN d.nm_ra END AS nm_ra,
       CASE WHEN depth >= 2 THEN d.co_circ END AS co_circ,
       CASE WHEN depth >= 3 THEN d.nm_mun END AS nm_mun,
       count(*) AS n_rows,
       count(DISTINCT (g.nom_prenom, g.code_postal)) AS n_donors,
       coalesce(sum(montant_total), 0)::DECIMAL(28, 2) AS amount
FROM latest_gifts g
LEFT JOIN district_lookup d ON d.code_postal IS NOT DISTINCT FROM g.code_postal,
     (VALUES ('all', 0), ('region', 1), ('district', 2), ('municipality', 3)) l(geo_level, depth)
GROUP BY ALL
