"""Partitioning by day and hash bucket for tables that receive per-invoice corrections.

A correction rewrites only the partition that contains its invoice.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tillwash.functions.times import utc_day
from tillwash.schema import UNKNOWN_MONTH
from tillwash.sources.warehouse import TableLayout, WarehouseTable

_COLUMN_PREFIX = "day_and_bucket_of_"
_ROWS_PER_PARTITION = 20_000_000


@dataclass(frozen=True)
class InvoiceSlices:
    """Day and hash bucket partitioning. Size ``buckets`` for one file of a few hundred MB each.

    The bucket count is encoded in the partition column name, so a table rejects any other count.
    """

    buckets: int = 1

    @classmethod
    def for_year_of(cls, rows_per_year: int) -> "InvoiceSlices":
        """Return a partitioning scheme sized for the given annual row count."""
        return cls(1 + rows_per_year // (365 * _ROWS_PER_PARTITION))

    @classmethod
    def of(cls, table: WarehouseTable) -> "InvoiceSlices":
        """Return the partitioning scheme of a table created with this class's ``layout``."""
        return cls(int(table.partition_by.removeprefix(_COLUMN_PREFIX)))

    @property
    def column_name(self) -> str:
        """The name of the partition column."""
        return f"{_COLUMN_PREFIX}{self.buckets}"

    def layout(self, schema: StructType) -> TableLayout:
        """Return a table layout with the partition column appended to ``schema``."""
        partition_field = StructField(self.column_name, StringType())
        return TableLayout(StructType([*schema, partition_field]), self.column_name)

    def slice_of(self, timestamp: Column, raw_invoiceno: Column) -> Column:
        """Build the partition column, with values such as ``2024-03-04_7``."""
        day = coalesce(utc_day(timestamp).cast("string"), lit(UNKNOWN_MONTH))
        bucket = pmod(xxhash64(raw_invoiceno), lit(self.buckets))
        return concat_ws("_", day, bucket).alias(self.column_name)
