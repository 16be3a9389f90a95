-- uses: latest_gifts
SELECT DISTINCT nom_prenom, code_postal FROM latest_gifts
