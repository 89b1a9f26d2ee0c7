"""Spark session utilities: shared scratch space, checkpointing, concurrent jobs and bounded collects."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.sql import quote

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

_SUMMARIES_PER_PARTITION = 3
_BYTES_PER_SUMMARY = 2**30
_MAX_TASKS = 2**31 - 1
_SCRATCH_SPACE = "tabwright.scratchSpace"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set the master, memory and shuffle partitions via ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("tabwright")
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. A checkpoint directory must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tabwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for persistent output."""
    return f"{get_shared_dir(spark)}/tabwright/{name}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path for an intermediate result, cleaned up by the innermost :func:`scratch_space`, if any."""
    scratch_name = spark.sparkContext.getLocalProperty(_SCRATCH_SPACE)
    return get_work_dir(spark, f"{scratch_name}/{name}" if scratch_name else name)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a dedicated temporary directory and delete it on exit.

    A DataFrame that reads those tables must be written out inside the block. The directory is scoped to the calling
    thread and the jobs it submits through :func:`run_concurrently`, so other work in the session is not affected.
    """
    sc = spark.sparkContext
    previous_name = sc.getLocalProperty(_SCRATCH_SPACE)
    scratch_name = f"scratch-{uuid.uuid4().hex}"
    sc.setLocalProperty(_SCRATCH_SPACE, scratch_name)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SPACE, previous_name)
        # If no shared directory was set up, nothing was written and there is nothing to delete.
        if sc.getCheckpointDir() is not None:
            folder = spark._jvm.org.apache.hadoop.fs.Path(
                f"{get_shared_dir(spark)}/tabwright/{scratch_name}"
            )
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``folder`` (by default from :func:`new_scratch_dir`) and read it back.

    This truncates lineage like :func:`checkpoint`, but also enables column pruning on later reads and gives Spark
    accurate size statistics for choosing broadcast joins.
    """
    folder = folder or new_scratch_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(
    df: DataFrame, *unique_key: str, reused: bool = False
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work, and checkpoint it if ``reused``.

    A scan with few partitions may have all of its rows in one of them, since a Parquet row group cannot be split. A
    scan with at least two partitions per core is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 2 * parallelism:
        return df
    repartitioned = df.repartition(parallelism, *map(quote, unique_key))
    return checkpoint(repartitioned) if reused else repartitioned


def coalesce_scan(df: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Coalesce a scan's partitions, without a shuffle, before a stage where each task emits a large partial aggregate.

    Coalescing stops at about 1 GiB per task by Spark's size estimate, even if that leaves more than ``at_most``
    partitions. This keeps tasks on large tables short and cheap to retry.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    target_partitions = min(
        at_most, _SUMMARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.coalesce(
        max(
            math.ceil(target_partitions),
            min(size_bytes // _BYTES_PER_SUMMARY + 1, _MAX_TASKS),
        )
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow rows."""
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation from aggregated rows. Keys outside the schema are ignored; missing keys become null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def materialize_bounded(df: DataFrame, limit: int, description: str) -> DataFrame:
    """Materialize a small aggregate as a local relation, enforcing a row limit so that it is safe to broadcast."""
    rows = [row.asDict() for row in collect_bounded(df, limit, description)]
    return create_local_df(df.sparkSession, rows, df.schema)
