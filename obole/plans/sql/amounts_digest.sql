-- uses: asof_comparison
SELECT date_cumulatif AS report_date,
       left(format(E'Cumulatif {} (différence {} jour/{}jours)\n\n{}',
                   date_cumulatif, coalesce(jours_hier::TEXT, 'NA'), jours_lastweek,
                   string_agg(format('{}  {}$ ({} / {})', entite_politique,
                                     coalesce(montant_cumulatif::TEXT, 'NA'),
                                     coalesce(diff_hier::TEXT, 'NA'),
                                     coalesce(diff_lastweek::TEXT, 'NA')),
                              E'\n' ORDER BY montant_cumulatif DESC NULLS LAST, entite_politique)),
            276) AS digest
FROM asof_comparison
GROUP BY date_cumulatif, jours_hier, jours_lastweek
