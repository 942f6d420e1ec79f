"""Read, deduplicate and clean the message feed."""

from pyspark.sql import DataFrame, SparkSession

from tillwash.operators.cleanse import clean_retail
from tillwash.schema import CLEAN_COLUMNS, FEED_SCHEMA
from tillwash.sources.csv_files import file_stream_options


def read_feed_stream(
    spark: SparkSession, path: str, max_files: int = 1_000
) -> DataFrame:
    """Stream Parquet message files from a directory, up to ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**file_stream_options(max_files))
        .parquet(path)
    )


def read_feed_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages currently in a directory as a batch DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in the state
    store. Filter before this step where possible to limit state size.
    """
    return messages.dropDuplicates(["message_id"])


def clean_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and clean their invoice lines."""
    metadata_cols = ["message_id", "sent_at"]
    return clean_retail(deduplicate_messages(messages), keep=metadata_cols).select(
        *metadata_cols, *CLEAN_COLUMNS
    )
