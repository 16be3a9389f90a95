"""Helpers for applying vectorised functions to a column in size-bounded Arrow blocks."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_SIZE = 1 << 20
ROW_OVERHEAD = 32
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def sanitise_text(col_name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def iter_blocks(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of whole rows, each at most ``block_size`` bytes or list items plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    block_ids = (
        np.cumsum(length_fn(values).to_numpy() + ROW_OVERHEAD, dtype=np.int64)
        // block_size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def add_batch_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    block_fn: Callable[[pa.Array], Sequence],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``block_fn`` to each block of ``input_col``.

    Only ``input_col`` is sent to the Python workers, and no shuffle is needed.
    """
    set_default_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch, block_size):
                columns = zip(block_fn(block), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from evaluating it
    # again for a filter on its result.
    result_col = arrow_udf(process_batches, schema).asNondeterministic()(input_col)
    return unpack_struct_fields(df, result_col, schema.names)


def count_by_label(
    df: DataFrame,
    label_col: Column,
    text_col: Column,
    num_buckets: int,
    count_fn: Callable,
) -> dict[str, np.ndarray]:
    """Return the total bucket counts for each label, sorted by label.

    ``count_fn`` returns ``num_buckets`` counts per block, which each task pre-aggregates before the
    shuffle. The caller must bound the label cardinality. Null labels and labels whose counts are
    all zero are omitted.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_buckets))
        for batch in batches:
            for label in pc.unique(batch["label"]):
                for block in iter_blocks(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    totals[label.as_py()] += count_fn(block)
        for label, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "bucket": nonzero,
                    "n": total[nonzero],
                }
            )

    set_default_batch_size(df.sparkSession)
    aggregated = (
        df.select(label_col.cast("string").alias("label"), text_col.alias("text"))
        .where(col("label").isNotNull())
        .mapInArrow(count_partition, "label string, bucket long, n double")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    labels = pc.unique(aggregated["label"]).sort()
    counts = np.zeros((len(labels), num_buckets))
    indices = (
        pc.index_in(aggregated["label"], labels).to_numpy(),
        aggregated["bucket"].to_numpy(),
    )
    counts[indices] = aggregated["n"].to_numpy()
    return dict(zip(labels.to_pylist(), counts))


def unpack_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct`` as top-level columns."""
    temp_col = temp_column_name()
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already configures it.

    The limit matters because several copies of each batch are held off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
