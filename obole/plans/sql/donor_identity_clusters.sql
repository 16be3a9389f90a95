-- uses: distinct_donors, name_variant_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT code_postal, name_a AS source, name_b AS target FROM name_variant_pairs
    UNION ALL
    SELECT code_postal, name_b, name_a FROM name_variant_pairs
), reached AS (
    SELECT nom_prenom, code_postal, nom_prenom AS source
    FROM distinct_donors
    WHERE nom_prenom IS NOT NULL AND code_postal IS NOT NULL
    UNION
    SELECT nom_prenom, code_postal, target FROM reached JOIN links USING (code_postal, source)
)
SELECT nom_prenom, code_postal, min(source) AS identity_name, count(*) AS n_variants
FROM reached
GROUP BY ALL
