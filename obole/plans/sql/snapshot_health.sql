WITH nights AS (
    SELECT snapshot_date AS calendar_date, count(*) AS n, count(DISTINCT c) AS different,
           lag(count(*)) OVER (ORDER BY snapshot_date) AS n_before
    FROM contributions c
    GROUP BY snapshot_date
), days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM nights
)
SELECT calendar_date, coalesce(n, 0) AS n_rows, coalesce(n - different, 0) AS n_repeats,
       n - n_before AS row_change,
       CASE WHEN n IS NULL THEN 'missing' WHEN n < 0.99 * n_before THEN 'shrunk' ELSE 'ok' END
           AS verdict
FROM days LEFT JOIN nights USING (calendar_date)
