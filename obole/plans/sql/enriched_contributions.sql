-- uses: clean_contributions, district_lookup
SELECT c.* EXCLUDE (party_code), d.co_circ, d.nm_circ
FROM clean_contributions c
LEFT JOIN district_lookup d ON d.code_postal IS NOT DISTINCT FROM c.code_postal
