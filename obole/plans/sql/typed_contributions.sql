-- Every raw row with its typed fields. The party and its code are null for an untracked entity.
SELECT c.snapshot_date,
       nullif(nullif(c.nom_prenom, ''), 'NA') AS nom_prenom,
       nullif(nullif(c.code_postal, ''), 'NA') AS code_postal,
       CASE WHEN regexp_full_match(c.annee_financiere, ' *[0-9]{4} *')
            THEN c.annee_financiere::INT END AS annee_financiere,
       p.entite_politique,
       p.party_code,
       CASE WHEN regexp_full_match(c.montant_total, ' *[+-]?[0-9]{1,15}([.,][0-9]+)? *')
            THEN replace(c.montant_total, ',', '.')::DECIMAL(18, 2) END AS montant_total,
       c AS raw
FROM contributions c
LEFT JOIN party_aliases a ON a.alias_name = c.entite_politique
LEFT JOIN parties p ON p.entite_politique = coalesce(a.entite_politique, c.entite_politique)
