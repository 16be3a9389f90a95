-- uses: party_history, switch_balances
SELECT (row_number() OVER (ORDER BY montant_cumulatif DESC NULLS LAST, h.entite_politique))::INT
           AS row_no,
       h.entite_politique, montant_cumulatif, diff_hier, diff_semaine,
       donateurs, nouveaux_donateurs, anciens_donateurs, pct_nouveaux_donateurs,
       cumulatif_nouveaux, cumulatif_anciens, arrivees, departs, solde
FROM party_history h
LEFT JOIN switch_balances b ON b.entite_politique = h.entite_politique AND b.is_latest
WHERE date_cumulatif = (SELECT max(date_cumulatif) FROM party_history)
