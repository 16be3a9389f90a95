-- uses: typed_contributions
SELECT * EXCLUDE (raw)
FROM typed_contributions
WHERE entite_politique IS NOT NULL AND raw.type_dentite_politique = 'Parti'
