-- uses: nightly_overview
SELECT * EXCLUDE (annee_financiere) FROM nightly_overview
