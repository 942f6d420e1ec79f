"""Spark session helpers and the shared directory for checkpoints and intermediate results."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI or tests.

    The library works with any session, as results do not depend on these settings. Configure
    resources through ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName("tillwash")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return a task count that uses all cores and limits each task's work to ``max_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / max_per_task)
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwash-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tillwash/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read them back.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning.
    """
    path = work_folder(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an Observation holding the aggregates after an action."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the named aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get


def checkpoint_iteration(
    state_df: DataFrame, iteration: int, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint an iterative algorithm's state, like ``checkpoint_with_metrics``.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so they would grow
    to millions of digits after a dozen iterations. Every fifth iteration is therefore materialized
    to Parquet, which resets the estimate to the actual size.
    """
    state_df, observation = observe_metrics(state_df, **aggregates)
    materialized_df = (
        materialize_to_parquet(state_df, "loop_state")
        if iteration % 5 == 4
        else checkpoint(state_df)
    )
    return materialized_df, observation.get
