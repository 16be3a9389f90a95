-- uses: party_history, district_totals, switch_flows, switch_summary
SELECT date_cumulatif, h.entite_politique, annee_financiere, montant_cumulatif, donateurs,
       nouveaux_donateurs, diff_hier, diff_semaine,
       (SELECT count(*) FROM district_totals d
        WHERE d.date_cumulatif = h.date_cumulatif AND d.entite_politique = h.entite_politique)
           AS district_rows,
       (SELECT count(*) FROM switch_flows f
        WHERE f.date = h.date_cumulatif AND f.entite_politique = h.entite_politique) AS flow_rows,
       transfuges_entrants, transfuges_sortants
FROM party_history h
LEFT JOIN switch_summary s ON s.date = h.date_cumulatif AND s.entite_politique = h.entite_politique
