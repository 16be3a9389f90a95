"""Normalise chat and instruction data in various layouts into a single table of turns.

The fingerprint of a table or JSON record is the hash of its nested field paths, such as
``$.messages[].role``. It selects a layout, which maps fields to turns. If extra fields produce an
unregistered fingerprint, the first layout whose required fields are all present is used.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    inline,
    lit,
    map_entries,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from obole.functions.evaluation import prevent_inlining

JSON_DEPTH = 3

FieldReader = Callable[[str, str], Column]


@dataclass(frozen=True)
class FixedRoleMessage:
    """A single turn with a fixed role, whose text is its non-empty fields joined by blank lines."""

    role: str
    fields: tuple[str, ...]
    skip_if_empty: bool = False

    def paths(self) -> set[str]:
        return {f"$.{name}" for name in self.fields}

    def turns(self, read_field: FieldReader) -> Column:
        values = [nullif(read_field(name, "string"), lit("")) for name in self.fields]
        turns = F.array(_build_turn(lit(self.role), concat_ws("\n\n", *values)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class Message:
    """A single turn whose role is read from a field of the record."""

    role: str
    text: str

    def paths(self) -> set[str]:
        return {f"$.{self.role}", f"$.{self.text}"}

    def turns(self, read_field: FieldReader) -> Column:
        return F.array(
            _build_turn(
                read_field(self.role, "string"), read_field(self.text, "string")
            )
        )


@dataclass(frozen=True)
class MessageArray:
    """An array field with one turn per item. ``renamed`` maps source roles to canonical names."""

    array: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {f"$.{self.array}[].{self.role}", f"$.{self.array}[].{self.text}"}

    def turns(self, read_field: FieldReader) -> Column:
        def normalise_message(item: Column) -> Column:
            role = item[self.role].cast("string")
            role_cases = [when(role == old, new) for old, new in self.renamed.items()]
            return _build_turn(
                coalesce(*role_cases, role), item[self.text].cast("string")
            )

        items = read_field(
            self.array, f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
        )
        return coalesce(transform(items, normalise_message), F.array())


@dataclass(frozen=True)
class Layout:
    """A record format, defined by its ordered message ``parts`` and ``optional`` field paths.

    ``position`` names the field to order by when a conversation spans multiple records.
    """

    name: str
    parts: tuple[FixedRoleMessage | Message | MessageArray, ...]
    optional: tuple[str, ...] = ()
    position: str | None = None

    def required(self) -> set[str]:
        position_paths = {f"$.{self.position}"} if self.position else set()
        return position_paths.union(*(part.paths() for part in self.parts)) - set(
            self.optional
        )

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                yield fingerprint([*self.required(), *optional_paths])

    def turns(self, read_field: FieldReader) -> Column:
        def add_turn_number(turn: Column, index: Column) -> Column:
            number = (
                read_field(self.position, "bigint")
                if self.position
                else index.cast("bigint")
            )
            return struct(
                number.alias("turn"), turn.role.alias("role"), turn.text.alias("text")
            )

        return transform(
            concat(*(part.turns(read_field) for part in self.parts)), add_turn_number
        )


_SYSTEM_MESSAGE = FixedRoleMessage("system", ("system",), skip_if_empty=True)


def _build_qa_layout(question: str, answer: str) -> Layout:
    parts = (
        _SYSTEM_MESSAGE,
        FixedRoleMessage("user", (question,)),
        FixedRoleMessage("assistant", (answer,)),
    )
    return Layout(f"{question}_{answer}", parts, optional=("$.system",))


LAYOUTS = (
    Layout("turn_rows", (Message("role", "text"),), position="turn"),
    Layout(
        "messages",
        (_SYSTEM_MESSAGE, MessageArray("messages", "role", "content")),
        ("$.system",),
    ),
    Layout(
        "from_value",
        (
            _SYSTEM_MESSAGE,
            MessageArray(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        optional=("$.system",),
    ),
    Layout(
        "instruction_output",
        (
            _SYSTEM_MESSAGE,
            FixedRoleMessage("user", ("instruction", "input")),
            FixedRoleMessage("assistant", ("output",)),
        ),
        optional=("$.system", "$.input"),
    ),
    Layout(
        "instruction_response",
        (
            _SYSTEM_MESSAGE,
            FixedRoleMessage("user", ("instruction", "context")),
            FixedRoleMessage("assistant", ("response",)),
        ),
        optional=("$.system", "$.context"),
    ),
    _build_qa_layout("prompt", "completion"),
    _build_qa_layout("prompt", "response"),
    _build_qa_layout("question", "answer"),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def field_paths(dtype: DataType, prefix: str = "$") -> list[str]:
    """Return the path of every leaf field in a schema."""
    if isinstance(dtype, StructType):
        return [
            path
            for child in dtype
            for path in field_paths(child.dataType, f"{prefix}.{child.name}")
        ]
    if isinstance(dtype, ArrayType):
        return field_paths(dtype.elementType, f"{prefix}[]")
    return [prefix]


class LayoutRegistry:
    """A registry of layouts, looked up by schema fingerprint.

    ``pinned`` maps fingerprints to layout names, to resolve schemas that match multiple layouts.
    """

    def __init__(
        self,
        layouts: Sequence[Layout] = LAYOUTS,
        pinned: Mapping[str, str] | None = None,
    ):
        self._layouts = {layout.name: layout for layout in layouts}
        defaults = {
            fp: layout.name
            for layout in reversed(layouts)
            for fp in layout.fingerprints()
        }
        self._names = defaults | dict(pinned or {})

    def layout_of(self, schema: StructType, key_col: str = "conv_id") -> Layout:
        """Return the layout for a table schema, excluding ``key_col`` from the fingerprint."""
        paths = set(field_paths(schema)) - {f"$.{key_col}"}
        matches = (
            name for name, layout in self._layouts.items() if layout.required() <= paths
        )
        if name := self._names.get(fingerprint(paths)) or next(matches, None):
            return self._layouts[name]
        raise ValueError(
            f"no layout for the fields {sorted(paths)} ({fingerprint(paths)})"
        )

    def turns_of_table(self, records: DataFrame, key_col: str = "conv_id") -> DataFrame:
        """Extract ``conv_id``, ``turn``, ``role`` and ``text`` from a table in any known layout.

        The layout is resolved once from the schema. Null roles and texts become empty strings, a
        null or empty message array produces no turns, and duplicate rows are preserved. Other
        columns are ignored.
        """

        def read_field(name: str, dtype: str) -> Column:
            value = col(f"`{name}`") if name in records.columns else lit(None)
            return value if dtype.startswith("array") else value.try_cast(dtype)

        turns = self.layout_of(records.schema, key_col).turns(read_field)
        return records.select(col(key_col).alias("conv_id"), inline(turns))

    def classify_json(
        self, records: DataFrame, key_col: str = "conv_id", json_col: str = "record"
    ) -> DataFrame:
        """Return ``conv_id``, ``parsed``, ``paths``, ``fingerprint`` and ``layout`` per record.

        The layout is null if the JSON is null, is malformed or matches no known layout.
        """
        parsed_df = records.select(
            col(key_col).alias("conv_id"),
            prevent_inlining(try_parse_json(json_col)).alias("parsed"),
        )
        paths = sort_array(
            array_distinct(_json_paths(col("parsed"), lit("$"), JSON_DEPTH))
        )
        fingerprinted_df = parsed_df.withColumn(
            "paths", prevent_inlining(paths)
        ).withColumn("fingerprint", sha2(array_join("paths", "\n"), 256))
        exact_match = create_map(*map(lit, chain(*self._names.items())))[
            col("fingerprint")
        ]
        fallback_matches = [
            when(size(array_except(lit(sorted(layout.required())), "paths")) == 0, name)
            for name, layout in self._layouts.items()
        ]
        return fingerprinted_df.withColumn(
            "layout", coalesce(exact_match, *fallback_matches)
        )

    def turns_of_json(
        self, records: DataFrame, key_col: str = "conv_id", json_col: str = "record"
    ) -> DataFrame:
        """Extract turns like ``turns_of_table``, but detect the layout of each JSON record.

        Records with no matching layout produce no turns; use ``classify_json`` to find them.
        """

        def read_field(name: str, dtype: str) -> Column:
            return try_variant_get("parsed", f"$.{name}", dtype)

        layout_cases = [
            when(col("layout") == name, layout.turns(read_field))
            for name, layout in self._layouts.items()
        ]
        classified_df = self.classify_json(records, key_col, json_col)
        return classified_df.select("conv_id", inline(coalesce(*layout_cases)))


def _build_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _json_paths(value: Column, prefix: Column, depth: int) -> Column:
    if depth == 0:
        return F.array(prefix)
    object_paths = transform(
        map_entries(try_variant_get(value, "$", "map<string, variant>")),
        lambda entry: _json_paths(
            entry["value"], concat_ws(".", prefix, entry["key"]), depth - 1
        ),
    )
    array_paths = transform(
        try_variant_get(value, "$", "array<variant>"),
        lambda item: _json_paths(item, concat(prefix, lit("[]")), depth - 1),
    )
    return coalesce(flatten(object_paths), flatten(array_paths), F.array(prefix))
