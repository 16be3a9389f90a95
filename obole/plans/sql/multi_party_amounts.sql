-- uses: multi_party_gifts
WITH cells AS (
    SELECT nom_prenom, code_postal, annee_financiere, n, code,
           CASE WHEN NOT bool_or(party_code = code AND montant_total IS NULL)
                THEN sum(if(party_code = code, montant_total, 0)) END::DECIMAL(28, 2) AS amount
    FROM multi_party_gifts, unnest(['ABO', 'EC', 'MCO', 'PRO', 'UV']) codes(code)
    GROUP BY nom_prenom, code_postal, annee_financiere, n, code
)
SELECT nom_prenom, code_postal, annee_financiere, n,
       max(amount) FILTER (code = 'ABO') AS abo,
       max(amount) FILTER (code = 'EC') AS ec,
       max(amount) FILTER (code = 'MCO') AS mco,
       max(amount) FILTER (code = 'PRO') AS pro,
       max(amount) FILTER (code = 'UV') AS uv
FROM cells
GROUP BY nom_prenom, code_postal, annee_financiere, n
