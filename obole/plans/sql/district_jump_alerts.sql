-- uses: district_series
-- The medians are taken in cents, in which halves and quarters are exact as doubles.
WITH changes AS (
    SELECT b.*, (b.montant_cumulatif - a.montant_cumulatif)::DECIMAL(28, 2) AS day_change,
           (100 * day_change)::DOUBLE AS cents
    FROM district_series a JOIN district_series b USING (series, annee_financiere)
    WHERE b.date_cumulatif = a.date_cumulatif + 1 AND day_change IS NOT NULL
), centred AS (
    SELECT *, median(cents) OVER (PARTITION BY series, annee_financiere) AS centre FROM changes
), spread AS (
    SELECT *, median(abs(cents - centre)) OVER whole AS deviation, count(*) OVER whole AS n
    FROM centred
    WINDOW whole AS (PARTITION BY series, annee_financiere)
)
SELECT date_cumulatif, entite_politique, co_circ, nm_circ, annee_financiere, day_change,
       centre / 100 AS median_change, deviation / 100 AS median_deviation
FROM spread
WHERE n >= 5 AND abs(cents - centre) >= 20000 AND abs(cents - centre) > 5 * deviation
