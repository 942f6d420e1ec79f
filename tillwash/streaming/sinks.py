"""Restartable stream sinks: append to a folder, replace a table, or merge into a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwash.operators.lookup import LookupTable
from tillwash.session import checkpoint_with_metrics, temporary_settings
from tillwash.sources import storage
from tillwash.sources.warehouse import WarehouseTable

_STATE_STORE = "spark.sql.streaming.stateStore"

# Unbounded state must be stored on disk, not on the heap. Session settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and stops. In both cases, reusing ``checkpoint_path`` resumes it.
    """

    checkpoint_path: str
    interval: str | None = None


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    spark = stream.sparkSession
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    missing_settings = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with temporary_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", config.checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def append_to_folder(
    stream: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append a stream to a Parquet table. Its commit log hides files from uncommitted batches.

    The log identifies batches only by ID, so with a new checkpoint Spark would skip new batches
    as already committed. Raises ``ValueError`` in that case to prevent data loss.
    """
    spark = stream.sparkSession
    has_batches = storage.has_file(spark, f"{path}/_spark_metadata", "[0-9]*")
    if has_batches and not storage.has_file(
        spark, f"{config.checkpoint_path}/offsets", "[0-9]*"
    ):
        raise ValueError(
            f"{path} was written with another checkpoint than {config.checkpoint_path}"
        )
    return _start_query(
        stream, stream.writeStream.format("parquet").option("path", path), config
    )


def replace_table(
    totals: DataFrame, table: WarehouseTable, config: StreamConfig
) -> StreamingQuery:
    """Overwrite a table each micro-batch with a low-cardinality aggregate, such as hourly totals."""
    writer = totals.writeStream.outputMode("complete")
    return _start_query(
        totals, writer.foreachBatch(lambda batch, _: table.replace(batch)), config
    )


def for_each_update(
    totals: DataFrame, process_batch: Callable[[DataFrame], None], config: StreamConfig
) -> StreamingQuery:
    """Call ``process_batch`` with the updated rows of a streaming aggregate for each micro-batch.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = totals.writeStream.outputMode("update")
    return _start_query(
        totals, writer.foreachBatch(lambda batch, _: process_batch(batch)), config
    )


def _get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *version)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*version, *value_columns)).alias("newest")
    )
    return latest.select(*keys, "newest.*").select(*df.columns)


def merge_rows(
    changes: DataFrame,
    table: WarehouseTable,
    keys: Sequence[str],
    version: Sequence[str],
) -> None:
    """Upsert one row per key, keeping the row with the highest ``version``.

    The merge is idempotent. Only partitions with changes are rewritten, so the keys must be
    non-null and determine the partition. When the changed keys are small enough to broadcast,
    the other rows in those partitions are copied without a shuffle.
    """
    partition_column = table.partition_by
    partitions_agg = collect_set(partition_column or lit(""))
    changes, metrics = checkpoint_with_metrics(changes, partitions=partitions_agg)
    if not metrics["partitions"]:
        return
    existing = table.read()
    if partition_column:
        existing = existing.filter(col(partition_column).isin(metrics["partitions"]))

    merge_candidates = existing
    unchanged = existing.limit(0)
    changed_keys = LookupTable(changes.select(*keys).distinct(), keys)
    if changed_keys.fits_broadcast:
        merge_candidates = existing.join(
            broadcast(changed_keys.rows), list(keys), "left_semi"
        )
        unchanged = existing.join(broadcast(changed_keys.rows), list(keys), "left_anti")
    merged = unchanged.unionByName(
        _get_latest_per_key(merge_candidates.unionByName(changes), keys, version)
    )
    table.replace_partitions(merged.select(*existing.columns))
