-- uses: switch_balances
SELECT (row_number() OVER (ORDER BY solde DESC, entite_politique))::INT AS row_no,
       party_code, arrivees, departs, solde
FROM switch_balances
WHERE is_latest
UNION ALL
SELECT (count(*) + 1)::INT, 'Total', sum(arrivees)::BIGINT, sum(departs)::BIGINT, sum(solde)::BIGINT
FROM switch_balances
WHERE is_latest
HAVING count(*) > 0
