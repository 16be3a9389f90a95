"""The parties to track, and the names under which they are published."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    get,
    lit,
    map_keys,
    try_element_at,
    when,
)

from obole.columns import PARTY, PARTY_CODE, PARTY_NO
from obole.functions.parsing import NULL_MARKERS

MAX_ENTRIES = 1000


@dataclass(frozen=True)
class Roster:
    """Party configuration, compiled into literal expressions.

    Literals avoid a join and let the name filter be pushed down to the scan. For shuffles, parties
    are encoded as small integers that sort in the same order as their names.

    ``codes`` maps each canonical name to its short code; ``aliases`` maps other exact spellings
    to a canonical name.
    """

    codes: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls, parties: DataFrame, aliases: DataFrame, max_entries: int = MAX_ENTRIES
    ) -> "Roster":
        """Read the two configuration tables. They become literals, so their size is limited."""
        entries = parties.select(lit(False), PARTY, PARTY_CODE).union(
            aliases.select(lit(True), "alias_name", PARTY)
        )
        rows = entries.coalesce(1).take(max_entries + 1)
        if len(rows) > max_entries:
            raise ValueError(
                f"a roster holds at most {max_entries} parties and aliases"
            )
        return cls(
            codes={key: value for is_alias, key, value in rows if not is_alias},
            aliases={key: value for is_alias, key, value in rows if is_alias},
        )

    @cached_property
    def names(self) -> list[str]:
        """Canonical names in code point order. A party's number is its index in this list."""
        return sorted(self.codes)

    @property
    def numbers(self) -> range:
        return range(len(self.codes))

    @cached_property
    def numbers_by_code(self) -> dict[str, list[int]]:
        """Party numbers grouped by short code, with the codes in code point order."""
        return {
            code: [
                number
                for number, name in enumerate(self.names)
                if self.codes[name] == code
            ]
            for code in sorted(set(self.codes.values()))
        }

    @cached_property
    def spellings(self) -> dict[str, int]:
        """Party numbers keyed by accepted spelling. Aliases are not resolved transitively."""
        canonical_names = {name: name for name in self.names} | dict(self.aliases)
        return {
            spelling: self.names.index(name)
            for spelling, name in sorted(canonical_names.items())
            if name in self.codes and spelling not in NULL_MARKERS
        }

    def number_of_spelling(self, spelling: Column | str) -> Column:
        """Return the party number for a published name, or null for an untracked entity."""
        return try_element_at(self._spelling_map, spelling)

    def name(self, number: Column | str = PARTY_NO) -> Column:
        """Return the canonical name for a party number."""
        return get(map_keys(self._code_map), number).alias(PARTY)

    def code(self, name: Column | str = PARTY) -> Column:
        """Return the short code for a canonical name, or null for any other value."""
        return try_element_at(self._code_map, name).alias(PARTY_CODE)

    def per_party(self, agg_func: Callable[[Column], Column], value: Column) -> Column:
        """Aggregate an integer ``value`` with ``agg_func`` into an array indexed by party number.

        The aggregation buffer is fixed-width, which makes this much faster than ``collect_set``.
        """
        aggs = [
            agg_func(when(col(PARTY_NO) == number, value)) for number in self.numbers
        ]
        return array(*aggs).cast("array<int>")

    def parties_present(self) -> Column:
        """Aggregate a group's distinct party numbers into a sorted array."""
        return array_compact(self.per_party(F.max, col(PARTY_NO)))

    @cached_property
    def _spelling_map(self) -> Column:
        return _literal_map(self.spellings).cast("map<string,int>")

    @cached_property
    def _code_map(self) -> Column:
        return _literal_map(dict(sorted(self.codes.items()))).cast("map<string,string>")


def _literal_map(entries: Mapping) -> Column:
    return create_map(*[lit(item) for entry in entries.items() for item in entry])


# Quebec's five main provincial parties and their aliases in the public register.
QUEBEC_ROSTER = Roster(
    codes={
        "Coalition avenir Québec": "CAQ",
        "Parti conservateur du Québec": "PCQ",
        "Parti libéral du Québec": "PLQ",
        "Parti québécois": "PQ",
        "Québec solidaire": "QS",
    },
    aliases={
        "Coalition avenir Québec - L'équipe François Legault": "Coalition avenir Québec",
        "Parti conservateur du Québec - Équipe Éric Duhaime": "Parti conservateur du Québec",
        "Parti libéral du Québec/Quebec Liberal Party": "Parti libéral du Québec",
        "Québec solidaire  (avant fusion)": "Québec solidaire",
    },
)
