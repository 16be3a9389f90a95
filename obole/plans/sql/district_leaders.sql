-- uses: district_totals
WITH firsts AS (
    SELECT date_cumulatif, co_circ, nm_circ,
           entite_politique AS leader, montant_cumulatif AS leader_amount,
           lead(entite_politique) OVER standings AS runner_up,
           (montant_cumulatif - lead(montant_cumulatif) OVER standings)::DECIMAL(28, 2) AS margin
    FROM district_totals
    WHERE montant_cumulatif IS NOT NULL
    WINDOW standings AS (PARTITION BY date_cumulatif, co_circ, nm_circ
                         ORDER BY montant_cumulatif DESC, entite_politique)
    QUALIFY row_number() OVER standings = 1
)
SELECT *,
       leader <> lag(leader) OVER (PARTITION BY co_circ, nm_circ ORDER BY date_cumulatif)
           AS lead_changed
FROM firsts
