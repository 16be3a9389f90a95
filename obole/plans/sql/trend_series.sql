-- uses: party_totals
SELECT date_cumulatif, entite_politique, metric,
       if(metric = 'donateurs', donateurs::DOUBLE, montant_cumulatif::DOUBLE) AS metric_value,
       max(metric_value) OVER (PARTITION BY metric) AS metric_max
FROM party_totals, (VALUES ('montant_cumulatif'), ('donateurs')) charts(metric)
