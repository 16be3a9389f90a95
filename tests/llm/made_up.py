"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obole.llm.tables import SCHEMAS

SYLLABLES = {
    "north": "ka ko ki tak sk rv ul ja".split(),
    "south": "ma me mi don bel que za ño".split(),
    "east": "да ны по сть ра ве".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 456 !?",
    "a",
    "İSTANBUL ǅ ß K \x00 \x1c\x85\xa0 　 end  \n\n  x",
    "😀 é 𝒜 漢字かな, it's <|endoftext|> we'll  'LL",
    "x" * 30_000,
    generate_text(random.Random(0), 40_000),
]


def table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a corpus table name."""
    return spark.createDataFrame(table(schema, rows)).coalesce(2)


def documents(
    spark: SparkSession, texts: list[str | None] | dict, *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, using list indices or dict keys as document IDs.

    Each name in ``extra_columns`` adds a dummy column, for testing column name collisions.
    """
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return with_extra_columns(
        make_dataframe(spark, "doc_id long, text string", list(rows)), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
