-- uses: multi_party_years
SELECT DISTINCT nom_prenom, code_postal FROM multi_party_years
