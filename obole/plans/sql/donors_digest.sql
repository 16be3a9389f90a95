-- uses: party_totals
SELECT date_cumulatif AS report_date,
       left(format(E'Nombre de donateurs au {} (première fois à ce parti/% première fois)\n\n{}',
                   date_cumulatif,
                   string_agg(format('{}  {} ({} / {} %)', entite_politique, donateurs,
                                     nouveaux_donateurs,
                                     round_even(100 * nouveaux_donateurs / donateurs, 0)::BIGINT),
                              E'\n' ORDER BY round_even(montant_cumulatif, 0) DESC NULLS LAST,
                                             entite_politique)),
            276) AS digest
FROM party_totals
GROUP BY date_cumulatif
