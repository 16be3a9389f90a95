-- uses: switch_summary
SELECT date, entite_politique, party_code,
       transfuges_entrants AS arrivees, transfuges_sortants AS departs, arrivees - departs AS solde,
       date = (SELECT max(date) FROM switch_summary) AS is_latest
FROM switch_summary JOIN parties USING (entite_politique)
