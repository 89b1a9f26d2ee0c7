"""Read Parquet as a stream and write streams to tables, with checkpointing so that queries can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.session import scratch_space
from tabwright.sources.batch_tables import BatchTable, KeyedTable
from tabwright.sources.tables import Table

# Streaming deduplication keeps state for every distinct row, which eventually outgrows the JVM heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_NUM_SALT_BUCKETS = 64


def read_stream(
    spark: SparkSession,
    table: Table,
    source_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    parent, separator, name = source_path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def run_stream(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_fn``, which must be idempotent per batch ID.

    Progress and state are checkpointed under ``output_dir``. With a trigger ``interval`` such as '1 minute', the query
    runs until stopped; otherwise it processes the available data and returns. RocksDB is used unless the session
    configures another state store. A micro-batch's intermediate tables are removed after it is written.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(stream_df.sparkSession):
            write_fn(batch_df, batch_id)

    conf = stream_df.sparkSession.conf
    conf.set(STATE_STORE, conf.get(STATE_STORE, None) or _ROCKS_DB)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{output_dir}/checkpoint").awaitTermination()


def append_to_table(
    stream_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to ``<output_dir>/table`` with exactly-once semantics and return the table."""
    table = BatchTable(stream_df.sparkSession, f"{output_dir}/table")
    run_stream(stream_df, table.write, output_dir, interval)
    return table.read() if table.batches() else _create_empty_df(stream_df)


def upsert_to_table(
    stream_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into ``<output_dir>/table`` by ``keys`` and return the table."""
    table = KeyedTable(stream_df.sparkSession, f"{output_dir}/table", keys)
    run_stream(stream_df, table.write, output_dir, interval)
    return table.read() if table.batches() else _create_empty_df(stream_df)


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def deduplicate_rows(stream_df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Deduplicate a stream on all columns except ``id_column``, no matter how late the duplicates arrive.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation combines them
    before the shuffle instead, and a row is emitted only when its first-seen and last-seen micro-batches are the same.
    """
    dedup_columns = [column for column in stream_df.columns if column != id_column]
    agg_exprs = {"_first_batch": "min(_batch_time)", "_last_batch": "max(_batch_time)"}
    if id_column:
        agg_exprs[id_column] = f"min({sql.quote(id_column)})"
    aggregated_df = sql.aggregate(
        sql.with_columns(stream_df, {"_batch_time": "current_timestamp()"}),
        dedup_columns,
        agg_exprs,
    )
    return sql.select(
        aggregated_df.filter("_first_batch = _last_batch"), stream_df.columns
    )


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping only keys in state. A salted first pass reduces skew from hot keys."""
    salted_df = sql.with_columns(
        stream_df, {"_salt": f"spark_partition_id() % {_NUM_SALT_BUCKETS}"}
    )
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])
