-- uses: typed_contributions
WITH kept AS (
    SELECT * FROM typed_contributions
    WHERE entite_politique IS NOT NULL AND raw.type_dentite_politique = 'Parti'
), defects(snapshot_date, reason, text) AS (
    SELECT snapshot_date, 'other_party', raw.entite_politique FROM typed_contributions
    WHERE entite_politique IS NULL
    UNION ALL
    SELECT snapshot_date, 'other_type', raw.type_dentite_politique FROM typed_contributions
    WHERE entite_politique IS NOT NULL AND raw.type_dentite_politique IS DISTINCT FROM 'Parti'
    UNION ALL
    SELECT snapshot_date, 'bad_year', raw.annee_financiere FROM kept WHERE annee_financiere IS NULL
    UNION ALL
    SELECT snapshot_date, 'bad_amount', raw.montant_total FROM kept WHERE montant_total IS NULL
    UNION ALL
    SELECT snapshot_date, 'no_name', raw.nom_prenom FROM kept WHERE nom_prenom IS NULL
    UNION ALL
    SELECT snapshot_date, 'no_postal_code', raw.code_postal FROM kept WHERE code_postal IS NULL
)
SELECT snapshot_date, reason, nullif(nullif(text, ''), 'NA') AS raw_value, count(*) AS n_rows
FROM defects
GROUP BY ALL
