-- uses: open_years, switch_balances
WITH party_lines AS (
    SELECT date, is_latest,
           string_agg(printf(E'%-3s %3d-%3d=%3d\n', party_code, arrivees, departs, solde), ''
                      ORDER BY solde DESC, entite_politique) AS body
    FROM switch_balances
    GROUP BY ALL
)
SELECT snapshot_date AS report_date,
       format(E'Nombre de transfuges {}-{} au {}\nParti Entrants Sortants Solde\n',
              open_year - 1, open_year, snapshot_date) AS heading,
       (SELECT body FROM party_lines WHERE date = snapshot_date) AS body,
       (SELECT body FROM party_lines WHERE is_latest) AS latest_body,
       format('(un transfuge donne à un parti par année en {0} et {1}'
                  || ' et a changé entre {0} et {1})',
              open_year - 1, open_year) AS footer
FROM open_years
WHERE open_year IS NOT NULL
