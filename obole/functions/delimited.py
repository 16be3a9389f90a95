"""Line parsing for semicolon-delimited Windows-1252 text and the published CSV files.

Spark's CSV reader does not support this charset, binds columns by position, and silently repairs
malformed quoting. The extract schema drifts between snapshots and malformed lines must be
quarantined, so lines are split with column expressions instead.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_size,
    btrim,
    concat,
    concat_ws,
    decode,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

SEPARATOR = ";"
QUOTE = '"'

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers
# are possessive, so a field of any length is matched without backtracking.
FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^";]*+))'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+\z"
# Separates values after unquoting. It is not in Windows-1252, so no value can contain it.
INTERNAL_DELIMITER = "\N{SYMBOL FOR UNIT SEPARATOR}"

# Windows-1252 differs from ISO-8859-1 in these bytes only.
CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))
COMMON_FRENCH_CHARS = "œŒ’"


def decode_windows_1252(line: Column) -> Column:
    """Decode Windows-1252 bytes to a string. The five undefined bytes become U+FFFD."""
    text = decode(line, "ISO-8859-1")
    # translate() is several times slower than replace(), so use it only for rare characters.
    for character in COMMON_FRENCH_CHARS:
        latin1_char = character.encode("cp1252").decode("latin-1")
        text = replace(text, lit(latin1_char), lit(character))
    corrected = translate(
        text,
        CP1252_SPECIFIC_BYTES.decode("latin-1"),
        CP1252_SPECIFIC_BYTES.decode("cp1252", "replace"),
    )
    return when(text.rlike(r"[\x80-\x9f]"), corrected).otherwise(text)


def count_byte(line: Column, character: str) -> Column:
    """Count occurrences of an ASCII character in a binary line without decoding it."""
    stripped = replace(line.cast("string"), lit(character))
    return octet_length(line) - octet_length(stripped)


def count_fields(line: Column) -> Column:
    """Count the fields in a binary line, returning null if its quoting is malformed."""
    quoted_count = array_size(_split_quoted(decode(line, "ISO-8859-1")))
    unquoted_count = count_byte(line, SEPARATOR) + 1
    return when(line.cast("string").contains(QUOTE), quoted_count).otherwise(
        unquoted_count
    )


def split_fields(text: Column) -> Column:
    """Split a decoded line into unquoted values, returning null if its quoting is malformed."""
    return when(text.contains(QUOTE), _split_quoted(text)).otherwise(
        split(text, SEPARATOR)
    )


def _split_quoted(text: Column) -> Column:
    delimited = regexp_replace(
        concat(lit(SEPARATOR), text), f";{FIELD_PATTERN}", f"{INTERNAL_DELIMITER}$1$2"
    )
    unescaped = replace(substr(delimited, lit(2)), lit(QUOTE * 2), lit(QUOTE))
    return when(text.rlike(VALID_LINE_PATTERN), split(unescaped, INTERNAL_DELIMITER))


def split_csv_line(text: Column) -> Column:
    """Split a Unicode CSV line into unquoted values, returning null if its quoting is malformed."""
    field_pattern = FIELD_PATTERN.replace(SEPARATOR, ",")

    def unquote(value: Column) -> Column:
        inner = value.substr(lit(2), length(value) - 2)
        unescaped = replace(inner, lit(QUOTE * 2), lit(QUOTE))
        return when(value.startswith(QUOTE), unescaped).otherwise(value)

    raw_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({field_pattern})"), 1
    )
    parsed_fields = when(
        text.rlike(VALID_LINE_PATTERN.replace(SEPARATOR, ",")),
        transform(raw_fields, unquote),
    )
    return when(text.contains(QUOTE), parsed_fields).otherwise(split(text, ","))


def _build_ascii_folding_map() -> dict[str, str]:
    """Map each Windows-1252 letter to its lower-case, unaccented ASCII form, if it has one."""
    charset = bytes(range(256)).decode("cp1252", "ignore")
    base_letters = {
        letter: unicodedata.normalize("NFD", letter.lower())[0] for letter in charset
    }
    return {letter: base for letter, base in base_letters.items() if "a" <= base <= "z"}


def snake_case(heading: Column) -> Column:
    """Convert a header to ASCII snake case: ``Type d'entité`` becomes ``type_dentite``."""
    folding_map = _build_ascii_folding_map()
    name = translate(
        heading, "".join(folding_map) + "'’", "".join(folding_map.values())
    )
    name = regexp_replace(regexp_replace(name, "[œŒ]", "oe"), "[æÆ]", "ae")
    name = btrim(regexp_replace(name, "[^a-z0-9]+", "_"), lit("_"))
    return regexp_replace(name, "^$", "x")


def deduplicate_names(names: Column) -> Column:
    """Make names unique by giving each duplicate the smallest unused suffix ``_2``, ``_3``, ..."""

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(acc) + 1)
        candidates = transform(suffixes, lambda suffix: concat_ws("_", name, suffix))
        first_unused = get(array_except(candidates, acc), 0)
        unique_name = when(array_contains(acc, name), first_unused).otherwise(name)
        return concat(acc, array(unique_name))

    return aggregate(names, array().cast("array<string>"), append_unique)


def parse_header(header_line: Column) -> Column:
    """Parse a binary header into unquoted fields, returning null if its quoting is malformed."""
    return _split_quoted(decode_windows_1252(header_line))
