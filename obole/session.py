"""Spark session setup, shared scratch space and concurrent execution of independent actions."""

import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 << 20
FINE_SPLIT_BYTES = 8 << 20
MERGE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MERGE_BYTES = 8 << 20
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ADAPTIVE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A snapshot is a small part of an unpartitioned archive. Small splits spread it across cores.
    "spark.sql.files.minPartitionNum": "200",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen is slower above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs share many stages, so their generated classes are worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls for every column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setting_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session tuned for the jobs. Master, memory and parallelism are left to the caller."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("obole").config(map=options).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="obole-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs with no output folder."""
    return f"{get_shared_folder(spark)}/obole-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    folder = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, it is compressed, supports column pruning and is read with only as many
    tasks as its size requires.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at ``SPLIT_BYTES``, for actions that buffer a task's rows in memory.

    Snapshots are about 25 times larger in memory than in Parquet, so Spark's default 128 MB split
    uses gigabytes in a sort or aggregation. An existing smaller setting is kept.
    """
    return _limit_setting(spark, SPLIT_SETTING, min, SPLIT_BYTES)


@contextmanager
def small_tasks(source: DataFrame) -> Iterator[None]:
    """Read ``source`` in small splits and keep shuffle partitions similarly small.

    With a fixed partition count, shuffle partitions would grow with the input. Instead, use at
    least one per input split and let AQE coalesce them only up to ``MERGE_BYTES``.
    """
    spark = source.sparkSession
    is_adaptive = spark.conf.get(ADAPTIVE_PARTITIONS_SETTING, None) is not None
    partitions_setting = (
        ADAPTIVE_PARTITIONS_SETTING if is_adaptive else PARTITIONS_SETTING
    )
    with limit_split_size(spark), _limit_setting(
        spark, MERGE_SETTING, min, MERGE_BYTES
    ):
        # A DataFrame keeps the splits from its first plan, so derive a new one to force replanning.
        num_splits = source.select("*").rdd.getNumPartitions()
        with _limit_setting(spark, partitions_setting, max, num_splits):
            yield


@contextmanager
def fine_tasks(source: DataFrame) -> Iterator[None]:
    """Apply ``small_tasks`` with smaller splits, for when every stage buffers nearly all rows.

    In such actions a full ``SPLIT_BYTES`` split uses over 300 MB, which leaves little headroom on
    a small executor.
    """
    with _limit_setting(
        source.sparkSession, SPLIT_SETTING, min, FINE_SPLIT_BYTES
    ), small_tasks(source):
        yield


@contextmanager
def _limit_setting(
    spark: SparkSession, setting: str, stricter: Callable[[int, int], int], bound: int
) -> Iterator[None]:
    """Temporarily set ``setting`` to the ``stricter`` of its current value and ``bound``.

    Threads share the setting, so overrides are reference-counted and the last to exit restores it.
    """
    key = spark, setting
    with _setting_lock:
        current = _parse_size(spark.conf.get(setting))
        if stricter(current, bound) != current:
            _original_settings.setdefault(key, spark.conf.get(setting, None))
            spark.conf.set(setting, bound)
        _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        with _setting_lock:
            _setting_ref_counts[key] -= 1
            if not _setting_ref_counts[key]:
                del _setting_ref_counts[key]
                if key in _original_settings:
                    _restore_setting(spark, setting, _original_settings.pop(key))


def _parse_size(value: str) -> int:
    number, unit = re.fullmatch("([0-9]+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _restore_setting(spark: SparkSession, setting: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(setting)
    else:
        spark.conf.set(setting, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The small final stages of one action would otherwise leave the cluster idle. All actions finish
    before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
