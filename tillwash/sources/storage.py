"""Path utilities and small marker file I/O for any file system that Spark supports.

This module never deletes data.
"""

import json
import logging
import os
import re
import shutil
import uuid
from collections.abc import Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.functions import isnotnull, udf

log = logging.getLogger(__name__)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize a path for comparison: add its scheme, resolve ``..`` and strip trailing slashes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def _glob_entries(spark: SparkSession, folder: str, names: str):
    """Return sorted file statuses matching the glob ``names``. The results stay in the JVM."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    file_system, pattern = _resolve(spark, f"{escaped_folder}/{names}")
    return file_system.globStatus(pattern) or []


def list_entries(spark: SparkSession, folder: str, names: str = "*") -> list[str]:
    """List the paths in ``folder`` that match the glob ``names``, in ascending order."""
    return [
        status.getPath().toString() for status in _glob_entries(spark, folder, names)
    ]


def count_entries(spark: SparkSession, folder: str, names: str = "*") -> int:
    """Count the entries matching the glob ``names`` without fetching them from the JVM."""
    return len(_glob_entries(spark, folder, names))


def last_entry(spark: SparkSession, folder: str, names: str) -> str | None:
    """Return the last matching path in sort order, or None, without fetching the others."""
    statuses = _glob_entries(spark, folder, names)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def has_file(spark: SparkSession, folder: str, names: str) -> bool:
    """Return whether any entry matching the glob ``names`` is a file."""
    return any(status.isFile() for status in _glob_entries(spark, folder, names))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def _canonical_prefix(spark: SparkSession, path: str) -> str:
    """Return the prefix shared by all paths under ``path``, with local symlinks resolved."""
    qualified = qualify_path(spark, path)
    resolved = (
        os.path.realpath(qualified.removeprefix("file:"))
        if qualified.startswith("file:/")
        else qualified
    )
    return resolved.removeprefix("file:") + "/"


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``target`` overlaps ``source``.

    Paths overlap if they are equal, if one contains the other, or if ``source`` is a glob that
    matches such a path.
    """
    file_system, pattern = _resolve(spark, source)
    matched_paths = [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]
    target_prefix = _canonical_prefix(spark, target)
    for path in [source, *matched_paths]:
        source_prefix = _canonical_prefix(spark, path)
        if source_prefix.startswith(target_prefix) or target_prefix.startswith(
            source_prefix
        ):
            raise ValueError(f"the output {target} overlaps {source}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, creating the target's parent directory if needed."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy(*_resolve(spark, source), *_resolve(spark, target), False, hadoop_conf)


def _copy_in_task(source: str, target: str) -> str | None:
    """Copy a file atomically with Arrow. Return an error message on failure, otherwise None."""
    try:
        (source_fs, source_path), (target_fs, target_path) = (
            FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
            for path in (source, target)
        )
        temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        with (
            source_fs.open_input_stream(source_path, compression=None) as reader,
            target_fs.open_output_stream(temp_path, compression=None) as writer,
        ):
            shutil.copyfileobj(reader, writer, 2**20)
        target_fs.move(temp_path, target_path)
    except (OSError, pa.ArrowException) as error:
        return repr(error)
    return None


def copy_files(spark: SparkSession, names: Mapping[str, str], folder: str) -> None:
    """Copy files into a new ``folder`` on executors. ``names`` maps source paths to target names.

    Tasks use Arrow file systems. Files that Arrow cannot access, e.g. on ``viewfs:``, fall back to
    ``copy_file`` with a warning.
    """
    folder = qualify_path(spark, folder)
    create_folder(spark, folder)
    path_pairs = [
        (qualify_path(spark, path), f"{folder}/{name}") for path, name in names.items()
    ]
    copy_udf = udf(_copy_in_task, "string", useArrow=False).asNondeterministic()
    paths_df = spark.createDataFrame(path_pairs, "source string, target string")
    failed_df = paths_df.withColumn("reason", copy_udf("source", "target")).filter(
        isnotnull("reason")
    )
    for source, target, reason in failed_df.collect():
        log.warning(
            "copying %s through Hadoop, as a task could not: %s", source, reason
        )
        copy_file(spark, source, target)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, sort_keys=True).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)
