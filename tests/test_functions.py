"""Tests for column expressions. All malformed inputs are synthetic."""

import csv
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, split

from obole.functions import arithmetic, delimited, display, parsing
from tests.made_up import make_df


def apply_column_function(spark, function, values, dtype="string") -> dict:
    """Apply ``function`` to a column of ``values`` and return a mapping from input to result."""
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return dict(
        zip(values, (row[0] for row in df.select(function(col("value"))).collect()))
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_amount(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "100": "100.00",
        " 12,5 ": "12.50",
        "+12.345": "12.35",
        "-12,345": "-12.35",
        "0,004" + "9" * 60: "0.00",
        "9" * 15 + ",999": "1" + "0" * 15,
    }
    invalid = [
        None,
        "",
        "NA",
        "1 234,50",
        "1,200,00",
        "5,",
        ",5",
        "1e3",
        "5\n",
        "\t5",
        "9" * 16,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert apply_column_function(spark, parsing.parse_amount, expected) == expected


def test_parse_year(spark):
    invalid = [
        "2020-2021",
        "2O22",
        "20 19",
        "+202",
        "2023\n",
        "٢٠٢٣",
        "20233",
        "NA",
        None,
    ]
    expected = {"2023": 2023, "  2024 ": 2024, "0099": 99} | dict.fromkeys(invalid)
    assert apply_column_function(spark, parsing.parse_year, expected) == expected


def test_missing_to_null_converts_only_empty_string_and_na(spark):
    expected = {"": None, "NA": None, None: None, "na": "na", " NA": " NA", " ": " "}
    assert apply_column_function(spark, parsing.missing_to_null, expected) == expected


def test_parse_filename_date_requires_valid_date_and_exact_suffix(spark):
    invalid = [
        "2023-02-29x.csv",
        "2024-2-29x.csv",
        "2024-02-29x.csv.tmp",
        "2024-02-29xacsv",
    ]
    expected = {"2024-02-29x.csv": date(2024, 2, 29), "x.csv": None} | dict.fromkeys(
        invalid
    )
    assert (
        apply_column_function(
            spark, lambda name: parsing.parse_filename_date(name, "x.csv"), expected
        )
        == expected
    )


def test_every_byte_decodes_as_windows_1252(spark):
    lines = [bytes([code]) for code in range(256)] + [bytes(range(256))]
    expected = {line: line.decode("cp1252", "replace") for line in lines}
    assert (
        apply_column_function(spark, delimited.decode_windows_1252, lines, "binary")
        == expected
    )


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(0)
    lines = {"".join(rng.choices('ab;"" $é', k=rng.randint(1, 9))) for _ in range(3000)}

    def parse_fields(line: str) -> list[str] | None:
        outside_quotes = re.sub(r'(?:^|(?<=;))"(?:[^"]|"")*"(?=;|$)', "", line)
        return (
            None if '"' in outside_quotes else next(csv.reader([line], delimiter=";"))
        )

    expected = {line: parse_fields(line) for line in lines}
    assert apply_column_function(spark, delimited.split_fields, expected) == expected
    counts = {
        line.encode("cp1252"): values and len(values)
        for line, values in expected.items()
    }
    assert (
        apply_column_function(spark, delimited.count_fields, counts, "binary") == counts
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    value = 'a;"' * 100_000
    line = '"' + value.replace('"', '""') + '";b'
    assert apply_column_function(spark, delimited.split_fields, [line]) == {
        line: [value, "b"]
    }


def test_snake_case_normalizes_headers_to_ascii(spark):
    expected = {
        "Type d'entité politique": "type_dentite_politique",
        " MONTANT  TOTAL ($)": "montant_total",
        "L’Œuvre æ Ÿ": "loeuvre_ae_y",
        "Straße n°2": "stra_e_n_2",
        "?": "x",
        "": "x",
    }
    assert apply_column_function(spark, delimited.snake_case, expected) == expected


def test_deduplicate_names_appends_smallest_unused_suffix(spark):
    expected = {
        "a a_2 a a a_2": ["a", "a_2", "a_3", "a_4", "a_2_2"],
        "a a": ["a", "a_2"],
    }
    actual = apply_column_function(
        spark, lambda names: delimited.deduplicate_names(split(names, " ")), expected
    )
    assert actual == expected


def test_divide_half_even_matches_exact_rounding(spark):
    pairs = [(a, b) for a in range(40) for b in range(1, 9)] + [
        (2**60 + 1, 2),
        (2**60 + 3, 2),
    ]
    df = make_df(spark, "a bigint, b bigint", pairs)
    rounded = df.select(arithmetic.divide_half_even(df.a, df.b)).collect()
    assert [row[0] for row in rounded] == [round(Fraction(a, b)) for a, b in pairs]


def test_format_dollars(spark):
    expected = {
        "2.5": "2$",
        "3.5": "4$",
        "-0.5": "0$",
        "-1234.5": "-1 234$",
        None: None,
    }
    expected["12345678901"] = "12 345 678 901$"
    actual = apply_column_function(
        spark, lambda text: display.format_dollars(text.cast("decimal(28,2)")), expected
    )
    assert actual == expected


def test_format_percentage(spark):
    expected = {0: "0.0%", 1: "6.2%", 3: "18.8%", 4: "25.0%", 16: "100.0%"}
    assert (
        apply_column_function(
            spark, lambda n: display.format_percentage(n, lit(16)), expected, "bigint"
        )
        == expected
    )


def test_pad_text_does_not_truncate(spark):
    expected = {5: "  5", -12: "-12", 1234: "1234", None: " NA"}
    assert (
        apply_column_function(
            spark, lambda value: display.pad_text(value, 3), expected, "bigint"
        )
        == expected
    )
