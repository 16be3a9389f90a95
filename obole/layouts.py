"""Published names, schemas and keys of the nightly job's four dated outputs."""

from datetime import date
from typing import NamedTuple

from obole.columns import (
    DISTRICT_KEY,
    FLOWS_DATE,
    ORIGIN,
    PARTY,
    TOTAL,
    TOTALS_DATE,
    YEAR,
)
from obole.functions.arithmetic import MONEY_TYPE


class DatedOutput(NamedTuple):
    """Output column types, in published order. The string columns form the key within a date."""

    columns: dict[str, str]
    date: str

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_PARTY_YEAR_SCHEMA = {PARTY: "string", YEAR: "int"}
_MEASURES_SCHEMA = {
    TOTAL: MONEY_TYPE,
    "donateurs": "bigint",
    "anciens_donateurs": "bigint",
    "nouveaux_donateurs": "bigint",
    "cumulatif_anciens": MONEY_TYPE,
    "cumulatif_nouveaux": MONEY_TYPE,
    "pct_nouveaux_donateurs": "double",
    "pct_cumulatif_nouveaux": "double",
    TOTALS_DATE: "date",
}
_MARGINS_SCHEMA = {"transfuges_entrants": "bigint", "transfuges_sortants": "bigint"}

DATED_OUTPUTS = {
    "cumulatif": DatedOutput(_PARTY_YEAR_SCHEMA | _MEASURES_SCHEMA, TOTALS_DATE),
    "cumulatif_circ": DatedOutput(
        _PARTY_YEAR_SCHEMA | dict.fromkeys(DISTRICT_KEY, "string") | _MEASURES_SCHEMA,
        TOTALS_DATE,
    ),
    "transfuges_od": DatedOutput(
        {PARTY: "string", ORIGIN: "string", "n": "bigint", FLOWS_DATE: "date"},
        FLOWS_DATE,
    ),
    "transfuges_summary": DatedOutput(
        {PARTY: "string", **_MARGINS_SCHEMA, FLOWS_DATE: "date"}, FLOWS_DATE
    ),
}


def published_name(day: date, output: str) -> str:
    """Return the published file name for the given date and output."""
    return f"{day}_{output}.csv"
