-- uses: yearly_switch_flows, party_totals
WITH RECURSIVE rates AS (
    SELECT parti_origine, entite_politique,
           sum(n) / sum(sum(n)) OVER (PARTITION BY parti_origine) AS rate
    FROM yearly_switch_flows
    GROUP BY parti_origine, entite_politique
    UNION ALL
    SELECT entite_politique, entite_politique,
           if(entite_politique IN (SELECT parti_origine FROM yearly_switch_flows), 0, 1)
    FROM parties
), today AS (
    SELECT * FROM party_totals WHERE date_cumulatif = (SELECT max(snapshot_date) FROM contributions)
), shares AS (
    SELECT entite_politique, 0 AS years_ahead,
           coalesce(donateurs, 0) / (SELECT sum(donateurs) FROM today) AS donor_share
    FROM parties LEFT JOIN today USING (entite_politique)
    WHERE EXISTS (SELECT * FROM today)
    UNION ALL
    SELECT r.entite_politique, s.years_ahead + 1, sum(s.donor_share * r.rate)
    FROM shares s JOIN rates r ON r.parti_origine = s.entite_politique
    WHERE s.years_ahead < 20
    GROUP BY r.entite_politique, s.years_ahead
)
SELECT * FROM shares
