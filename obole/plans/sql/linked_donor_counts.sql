-- uses: latest_gifts, donor_identity_clusters
WITH gifts AS (
    SELECT linked, entite_politique,
           max(annee_financiere) OVER () - annee_financiere AS years_back,
           dense_rank() OVER (ORDER BY linked, code_postal,
                                       coalesce(if(linked, identity_name, NULL), nom_prenom))
               AS donor
    FROM latest_gifts LEFT JOIN donor_identity_clusters USING (nom_prenom, code_postal),
         (VALUES (false), (true)) views(linked)
), lone AS (
    SELECT * FROM gifts QUALIFY count(*) OVER (PARTITION BY donor, years_back) = 1
), flagged AS (
    SELECT linked, entite_politique,
           NOT EXISTS (SELECT * FROM gifts e
                       WHERE e.donor = g.donor AND e.entite_politique = g.entite_politique
                         AND e.years_back > 0) AS is_new,
           donor IN (SELECT donor FROM lone a JOIN lone b USING (donor)
                     WHERE a.years_back = 1 AND b.years_back = 0
                       AND a.entite_politique <> b.entite_politique) AS switched
    FROM gifts g
    WHERE years_back = 0
)
SELECT entite_politique,
       count(*) FILTER (NOT linked) AS donateurs,
       count(*) FILTER (NOT linked AND is_new) AS nouveaux_donateurs,
       count(*) FILTER (linked AND is_new) AS linked_new,
       count(*) FILTER (NOT linked AND switched) AS arrivees,
       count(*) FILTER (linked AND switched) AS linked_arrivals
FROM flagged
GROUP BY entite_politique
