-- uses: donor_party_years
WITH steps AS (
    SELECT donor, annee_financiere, sum(amount) AS amount,
           string_agg(DISTINCT party_code, '+' ORDER BY party_code) AS step,
           step IS DISTINCT FROM lag(step) OVER (PARTITION BY donor ORDER BY annee_financiere)
               AS is_turn
    FROM donor_party_years
    GROUP BY donor, annee_financiere
), paths AS (
    SELECT string_agg(step, '>' ORDER BY annee_financiere) FILTER (is_turn) AS party_path,
           (count(*) FILTER (is_turn))::INT AS n_steps,
           sum(amount) AS amount
    FROM steps
    GROUP BY donor
)
SELECT party_path, n_steps, count(*) AS n_donors, sum(amount)::DECIMAL(28, 2) AS amount
FROM paths
GROUP BY ALL
