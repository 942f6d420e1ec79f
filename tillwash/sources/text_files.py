"""Read text files as numbered lines for CSV validation by ``operators.csv_checks``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillwash.operators.lookup import lookup
from tillwash.session import checkpoint
from tillwash.sources.csv_files import source_file_name


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, one-based ``line_no`` and ``line_text``, including empty lines.

    Large files are read as parallel splits. A line's number is its position within its split plus
    the line count of all preceding splits, so the window only needs the per-split counts.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = checkpoint(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in split_keys],
            source_file_name().alias("file_name"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (cumulative_count - col("last")).alias("shift")
    )
    return lookup(lines_df, offsets_df, split_keys).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line_text"
    )
