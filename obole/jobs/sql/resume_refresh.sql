-- uses: pending_snapshots, party_totals, district_totals, switch_flows, switch_summary
WITH written(snapshot_date, output_name, counted) AS (
    SELECT date_cumulatif, 'cumulatif', donateurs FROM party_totals
    UNION ALL SELECT date_cumulatif, 'cumulatif_circ', donateurs FROM district_totals
    UNION ALL SELECT date, 'transfuges_od', n FROM switch_flows
    UNION ALL SELECT date, 'transfuges_summary', transfuges_entrants FROM switch_summary
), expected AS (
    SELECT snapshot_date,
           unnest(['cumulatif', 'cumulatif_circ', 'transfuges_od', 'transfuges_summary'])
               AS output_name
    FROM pending_snapshots
)
SELECT snapshot_date, output_name, count(counted) AS n_rows,
       coalesce(sum(counted), 0)::BIGINT AS n_counted
FROM expected LEFT JOIN written USING (snapshot_date, output_name)
GROUP BY ALL
