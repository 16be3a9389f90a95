-- uses: merged_archive, party_history
WITH refreshed AS (
    WITH contributions AS (SELECT * FROM merged_archive)
    SELECT * FROM ({{party_history}})
)
SELECT date_cumulatif, entite_politique, r.annee_financiere, r.montant_cumulatif, r.donateurs,
       r.diff_hier, r.diff_semaine,
       CASE WHEN h.row_no IS NULL THEN 'added'
            WHEN r.annee_financiere = h.annee_financiere
             AND r.donateurs = h.donateurs
             AND r.montant_cumulatif IS NOT DISTINCT FROM h.montant_cumulatif
             AND r.diff_hier IS NOT DISTINCT FROM h.diff_hier
             AND r.diff_semaine IS NOT DISTINCT FROM h.diff_semaine THEN 'same'
            ELSE 'changed' END AS row_state
FROM refreshed r LEFT JOIN party_history h USING (date_cumulatif, entite_politique)
