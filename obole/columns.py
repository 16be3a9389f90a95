"""Column names shared across the library.

The register is published in French. Outputs keep the French column names to stay consistent with
the source extracts.
"""

# Source columns from the register.
DATE = "snapshot_date"
NAME = "nom_prenom"
POSTAL = "code_postal"
YEAR = "annee_financiere"
PARTY = "entite_politique"
ENTITY_TYPE = "type_dentite_politique"
AMOUNT = "montant_total"

# Columns derived during cleaning.
PARTY_NO = "party_no"
PARTY_CODE = "party_code"
OPEN_YEAR = "open_year"
AMOUNT_TEXT = "amount_text"

# Postal code lookup columns.
LOOKUP_POSTAL = "co_postl"
DISTRICT_CODE = "co_circ"
DISTRICT_NAME = "nm_circ"
MUNICIPALITY = "nm_mun"
REGION = "nm_ra"

# Nightly output columns.
TOTAL = "montant_cumulatif"
TOTALS_DATE = "date_cumulatif"
ORIGIN = "parti_origine"
FLOWS_DATE = "date"

DONOR_KEY = (NAME, POSTAL)
DISTRICT_KEY = (DISTRICT_CODE, DISTRICT_NAME)
EXTRACT_FIELDS = (NAME, POSTAL, YEAR, PARTY, ENTITY_TYPE, AMOUNT)
POSTAL_FIELDS = (LOOKUP_POSTAL, DISTRICT_CODE, DISTRICT_NAME, MUNICIPALITY, REGION)
