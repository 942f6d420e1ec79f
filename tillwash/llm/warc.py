"""Write pages to deterministic, sharded WARC files and read them back.

Pages are range-partitioned and sorted by id into shards of roughly equal byte size. Each task
writes its shard in order and rolls over to a new file when the compressed size would exceed the
limit. Files are written under a temporary name and renamed on completion. Task retries are
idempotent because they write the same bytes to the same names. The manifest is written last and
commits the archive; readers open only the files it lists.

Tasks access the folder through Arrow file systems, which support local and mounted disks, HDFS,
S3, Google Cloud Storage and Azure.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    isnotnull,
    length,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwash.functions.rows import column
from tillwash.llm.key_ranges import (
    compute_balanced_ranges,
    hex_key,
    range_index,
    get_splitters,
)
from tillwash.llm.warc_records import (
    RESPONSE,
    build_info_record,
    build_page_record,
    read_pages,
)
from tillwash.operators.lookup import lookup
from tillwash.session import checkpoint
from tillwash.sources import storage

MANIFEST = "_manifest.json"

_FILE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "shard": pa.int32(),
        "pages": pa.int64(),
        "file_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)

_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)

# Rows that match on these columns are duplicates of the same page.
_IDENTITY_COLUMNS = ("page_id", "url", "digest")

_BATCH_BYTES = 2**23
_ROW_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings that, together with the input pages, fully determine an archive's bytes."""

    # Timestamp of every record. Using the system clock would make the output nondeterministic.
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    # Target uncompressed shard size. Shards are smaller if needed to reach min_shards.
    shard_bytes: int = 2**32
    min_shards: int = 24
    # Maximum compressed file size. Only a single-page file may exceed it.
    file_bytes: int = 10**9
    # Below this payload size, a revisit record's extra headers cost more than it saves.
    min_revisit_bytes: int = 100


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-qualified folder URI."""
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))


def _write_file(folder: str, file_name: str, members: Iterable[bytes]) -> dict:
    """Write a file atomically and return its metadata."""
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    size = 0
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record_count, member in enumerate(members, start=1):
            size += stream.write(member)
            digest.update(member)
    fs.move(temp_path, f"{path}/{file_name}")
    page_count = record_count - 1
    return {
        "file_name": file_name,
        "pages": page_count,
        "file_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _assign_records_to_files(
    shard: int, pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, bytes]]:
    """Yield (file name, record) pairs for a shard. Each file starts with a warcinfo record."""
    date = f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    file_index, remaining_bytes = 0, 0
    for page in pages:
        member = build_page_record(page, date)
        if len(member) > remaining_bytes:
            file_name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
            info_record = build_info_record(file_name, date)
            file_index = file_index + 1
            remaining_bytes = layout.file_bytes - len(info_record)
            yield file_name, info_record
        remaining_bytes -= len(member)
        yield file_name, member


def _write_shards(
    folder: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        for file_name, records in groupby(
            _assign_records_to_files(shard, shard_pages, layout), itemgetter(0)
        ):
            file_metadata = _write_file(folder, file_name, map(itemgetter(1), records))
            yield pa.RecordBatch.from_pylist(
                [file_metadata | {"shard": shard}], _FILE_SCHEMA
            )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the identity columns and ``original`` of pages that duplicate an earlier payload."""
    eligible_df = index_df.where(col("payload_bytes") >= min_bytes)
    original = F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
        "original"
    )
    digests_df = eligible_df.groupBy("digest").agg(original, count("*").alias("copies"))
    joined_df = lookup(
        eligible_df, digests_df.where(col("copies") > 1).drop("copies"), ["digest"]
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return joined_df.where(is_revisit).select(*_IDENTITY_COLUMNS, "original")


def write_archive(
    pages_df: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_column="page_id",
    url_column="url",
    content_column="html",
) -> None:
    """Write one WARC record per row to ``folder``, with the UTF-8 content as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records. Null content is written as
    an empty payload, and a null or empty URL is read back as null. Duplicate rows each get a
    record. A page with a null id sorts first and is never the target of a revisit. Pages with
    duplicate or null ids are distributed across shards by URL and payload. Empty input produces an
    archive with no WARC files. Other columns are ignored.

    Pages are scanned twice and shuffled once. After a failure, rerun with the same folder.
    Raises ``FileExistsError`` if the folder already contains a committed archive.
    """
    spark = pages_df.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    records_df = pages_df.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).alias("url"),
        coalesce(column(content_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    index_df = checkpoint(
        records_df.withColumn("payload_bytes", length("payload")).drop("payload")
    )
    range_key = concat(
        hex_key(col("page_id")), hex_key(xxhash64("url", "digest"))
    ).alias("key")
    row_size = (col("payload_bytes").cast("long") + _ROW_OVERHEAD_BYTES).alias("size")
    ranges = compute_balanced_ranges(
        index_df.select(range_key, row_size), layout.min_shards, layout.shard_bytes
    )

    # Attach revisit metadata with a union and a window so that no join shuffles the payloads.
    sort_columns = ["shard", "key", *_IDENTITY_COLUMNS]
    page_window = Window.partitionBy(*sort_columns)
    sorted_df = (
        records_df.unionByName(
            _find_revisits(index_df, layout.min_revisit_bytes), allowMissingColumns=True
        )
        .select("*", range_key)
        .withColumn("shard", range_index(col("key"), get_splitters(ranges)))
        .repartitionById(max(len(ranges), 1), "shard")
        .withColumn("original", F.max("original").over(page_window))
        .where(isnotnull("payload"))
        .withColumn("copy", row_number().over(page_window.orderBy("url")))
        .sortWithinPartitions(*sort_columns)
        .select("shard", "page_id", "url", "payload", "original", "copy")
    )
    storage.create_folder(spark, folder)
    listing_dir = f"_files-{uuid.uuid4().hex}"
    write_partition = partial(_write_shards, folder, layout)
    sorted_df.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA)).write.json(
        f"{folder}/{listing_dir}"
    )
    storage.create_json(
        spark, f"{folder}/{MANIFEST}", {"files": listing_dir, "shards": len(ranges)}
    )


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    if not storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return storage.read_json(spark, f"{folder}/{MANIFEST}")


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a committed archive's files: name, shard, page count, compressed size and SHA-256."""
    listing_path = f"{folder}/{_read_manifest(spark, folder)['files']}"
    return spark.read.schema(from_arrow_schema(_FILE_SCHEMA)).json(
        f"{listing_path}/part-*"
    )


def _read_file(folder: str, file_metadata: dict) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    file_name = file_metadata["file_name"]
    batch = []
    buffered_bytes = 0
    page_count = 0
    with fs.open_input_file(f"{path}/{file_name}") as stream:
        size = stream.size()
        for page_count, page in enumerate(read_pages(stream), start=1):
            batch.append(page | {"file_name": file_name})
            buffered_bytes += len(page["payload"] or b"") + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, _PAGE_SCHEMA)
                batch, buffered_bytes = [], 0
    if (page_count, size) != (file_metadata["pages"], file_metadata["file_bytes"]):
        raise ValueError(f"{file_name} is not the file that the manifest describes")
    yield pa.RecordBatch.from_pylist(batch, _PAGE_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per page, streaming its files and verifying every digest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null
    ``payload`` and the page id of its response in ``refers_to``. A corrupt file fails the read.
    """
    folder = storage.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_metadata in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            yield from _read_file(folder, file_metadata)

    num_partitions = max(_read_manifest(spark, folder)["shards"], 1)
    files_df = list_archive_files(spark, folder).repartitionById(
        num_partitions, "shard"
    )
    return files_df.mapInArrow(read_files, from_arrow_schema(_PAGE_SCHEMA))


def restore_payloads(records_df: DataFrame) -> DataFrame:
    """Fill each revisit in the output of ``read_archive`` with the payload of its response."""
    is_response = col("record_type") == RESPONSE
    revisits_df = records_df.where(~is_response).drop("payload")
    payloads_df = (
        records_df.where(is_response)
        .join(revisits_df.select("payload_digest").distinct(), "payload_digest")
        .groupBy("payload_digest")
        .agg(first("payload").alias("payload"))
    )
    return records_df.where(is_response).unionByName(
        lookup(revisits_df, payloads_df, ["payload_digest"])
    )
