"""Helpers to read, sample and filter corpus tables, and to locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from obole.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` distinct rows, regardless of partitioning.

    Rows are prefiltered by hash; otherwise every task would send ``size`` rows to the final task.
    """
    row_hash = xxhash64(*df.columns)
    modulus = max(df.count() // (2 * size), 1)
    return df.filter(row_hash % modulus == 0).distinct().orderBy(row_hash).limit(size)


def without(df: DataFrame, rejected_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Anti-join with ``rejected_df`` on ``key``, shuffling only if it is too large to broadcast."""
    return df.join(broadcast_if_small(rejected_df.select(key)), key, "left_anti")
