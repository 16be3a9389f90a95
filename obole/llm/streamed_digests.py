"""Streaming SHA-256 digests of texts stored in parts because they are too large for one row."""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from obole.llm.batches import set_default_batch_size


def digest_parts(
    parts: DataFrame, key: str, order_col: str, digest_cols: Mapping[str, str]
) -> DataFrame:
    """Compute hex digests per ``key``. ``digest_cols`` maps text columns to output column names.

    SHA-256 is sequential, so all parts of a key are streamed through one task, sorted by
    ``order_col``. The task holds one batch in memory at a time. Null parts are treated as empty,
    and null keys form a single group.
    """
    schema = (
        parts.select(key, *digest_cols).withColumnsRenamed(dict(digest_cols)).schema
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key_value, group in groupby(rows, itemgetter(key)):
            hashers = {name: hashlib.sha256() for name in digest_cols}
            for row in group:
                for name, hasher in hashers.items():
                    hasher.update((row[name] or "").encode())
            columns = [
                [key_value],
                *([hasher.hexdigest()] for hasher in hashers.values()),
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    set_default_batch_size(parts.sparkSession)
    sorted_df = (
        parts.select(key, order_col, *digest_cols)
        .repartition(key)
        .sortWithinPartitions(key, order_col)
    )
    return sorted_df.mapInArrow(digest_partition, schema)
