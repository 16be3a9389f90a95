-- uses: scoreboard
WITH rounded AS (
    SELECT *,
           list_transform(
               [montant_cumulatif, diff_hier, diff_semaine, donateurs, nouveaux_donateurs,
                anciens_donateurs, cumulatif_nouveaux, cumulatif_anciens],
               lambda x: replace(format('{:,}', round_even(x, 0)::BIGINT), ',', ' ')) AS shown,
           round_even(1000 * nouveaux_donateurs / donateurs, 0)::BIGINT AS tenths
    FROM scoreboard
)
SELECT row_no, entite_politique,
       coalesce(shown[1] || '$', 'NA') AS montant_cumulatif,
       coalesce(shown[2] || '$', 'NA') AS diff_hier,
       coalesce(shown[3] || '$', 'NA') AS diff_semaine,
       shown[4] AS donateurs, shown[5] AS nouveaux_donateurs, shown[6] AS anciens_donateurs,
       format('{}.{}%', tenths // 10, tenths % 10) AS pct_nouveaux_donateurs,
       coalesce(shown[7] || '$', 'NA') AS cumulatif_nouveaux,
       coalesce(shown[8] || '$', 'NA') AS cumulatif_anciens,
       coalesce(arrivees::TEXT, 'NA') AS arrivees,
       coalesce(departs::TEXT, 'NA') AS departs,
       coalesce(solde::TEXT, 'NA') AS solde
FROM rounded
