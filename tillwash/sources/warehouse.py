"""Parquet tables in the Spark catalog that never expose partially written data.

Overwriting a Parquet table deletes the old files before the new ones are committed. Instead, each
load is staged in its own directory, and the table points to it only once the write is complete::

    <location>/load-<id>/            immutable data files for one load
    <location>/_published/<n>.json   manifest ("note") of the layout and directories at version n

The manifest is committed before the catalog is updated. A change interrupted between two catalog
statements is therefore completed on next use, and sessions without a metastore can recover the table.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwash.schema import CLEAN_SCHEMA, require_schema
from tillwash.session import work_folder
from tillwash.sources import storage

_LOCATION_PROPERTY = "tillwash.location_id"
_VERSION_PROPERTY = "tillwash.version"
_WHOLE_TABLE = ""
_NO_LOAD = "empty"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableLayout:
    """A table schema and optional partition column, which must be last and a non-null string."""

    schema: StructType
    partition_by: str | None = None

    @classmethod
    def from_note(cls, manifest: dict) -> Self:
        """Deserialize a layout produced by ``to_note``."""
        return cls(StructType.fromJson(manifest["schema"]), manifest["partition_by"])

    def to_note(self) -> dict:
        """Serialize the layout to a JSON-compatible dict. Parquet table columns are all nullable."""
        return {
            "schema": self.schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
        }


CLEAN_LAYOUT = TableLayout(CLEAN_SCHEMA)


class WarehouseTable:
    """A single-writer catalog table with an enforced schema, created empty on first use.

    ``location`` defaults to a path under the session's warehouse directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        layout: TableLayout = CLEAN_LAYOUT,
    ):
        default_location = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/tillwash/{name.lower()}"
        )
        self.spark = spark
        self.name = name
        self.location = storage.qualify_path(spark, location or default_location)
        self.layout = layout
        self.schema = layout.schema
        self.partition_by = layout.partition_by

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, layout: TableLayout = CLEAN_LAYOUT
    ) -> Self:
        """Return a uniquely named scratch table in the shared directory."""
        return cls(
            spark, f"{prefix}_{uuid.uuid4().hex}", work_folder(spark, prefix), layout
        )

    @classmethod
    def existing(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Self:
        """Open a previously published table using the layout in its latest manifest."""
        unvalidated_table = cls(spark, name, location)
        version = unvalidated_table._latest_version()
        if not version:
            raise ValueError(
                f"no table has been published in {unvalidated_table.location}"
            )
        manifest = storage.read_json(spark, unvalidated_table._note_path(version))
        return cls(spark, name, location, TableLayout.from_note(manifest))

    def read(self) -> DataFrame:
        """Read the latest published version."""
        self._update_catalog()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table."""
        self.publish(self.stage(df))

    def replace_partitions(self, df: DataFrame, drop: Iterable[str] = ()) -> None:
        """Overwrite the partitions in ``df``, remove those in ``drop`` and keep the rest."""
        version = self._update_catalog()
        dropped = set(drop)
        retained_paths = {
            key: path
            for key, path in self._folders(version).items()
            if key not in dropped
        }
        self._record(
            version + 1, retained_paths | self._folders_of_load(self.stage(df))
        )

    def stage(self, df: DataFrame) -> str:
        """Write a load without exposing it to readers, and return its ID for ``publish``."""
        require_schema(df.schema, self.schema)
        load_id = f"load-{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance to avoid every task writing a small file to every partition.
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(f"{self.location}/{load_id}", partitionBy=self.partition_by)
        return load_id

    def publish(self, load_id: str) -> None:
        """Commit a staged load, replacing the table's entire contents."""
        self._record(self._update_catalog() + 1, self._folders_of_load(load_id))

    def unused_loads(self) -> list[str]:
        """List superseded, rejected and interrupted load directories for a retention job to delete.

        In-progress loads are also listed, so call this only when no job is writing to the table.
        """
        active_load_ids = {
            path.split("/")[0]
            for path in self._folders(self._latest_version()).values()
        }
        load_paths = storage.list_entries(self.spark, self.location, "load-*")
        return [
            path
            for path in load_paths
            if path.rpartition("/")[2] not in active_load_ids
        ]

    def _note_path(self, version: int) -> str:
        return f"{self.location}/_published/{version:012d}.json"

    def _latest_version(self, known_version: int = 0) -> int:
        """Return the latest version, skipping the manifest listing if ``known_version`` is current."""
        if known_version and not storage.exists(
            self.spark, self._note_path(known_version + 1)
        ):
            return known_version
        manifest_path = storage.last_entry(
            self.spark, f"{self.location}/_published", "*.json"
        )
        return (
            int(manifest_path.rpartition("/")[2].removesuffix(".json"))
            if manifest_path
            else 0
        )

    def _folders(self, version: int) -> dict[str, str]:
        """Map each partition in ``version`` to its directory, relative to the table location."""
        if not version:
            return {}
        manifest = storage.read_json(self.spark, self._note_path(version))
        stored_layout = TableLayout.from_note(manifest)
        require_schema(stored_layout.schema, self.schema)
        if stored_layout.partition_by != self.partition_by:
            raise ValueError(
                f"{self.location} is partitioned by {stored_layout.partition_by}"
            )
        return manifest["folders"]

    def _folders_of_load(self, load_id: str) -> dict[str, str]:
        if not self.partition_by:
            return {_WHOLE_TABLE: load_id}
        paths = storage.list_entries(
            self.spark, f"{self.location}/{load_id}", f"{self.partition_by}=*"
        )
        dir_names = [path.rpartition("/")[2] for path in paths]
        return {
            unquote(name.partition("=")[2]): f"{load_id}/{name}" for name in dir_names
        }

    def _record(self, version: int, partition_paths: dict[str, str]) -> None:
        manifest = self.layout.to_note() | {"folders": partition_paths}
        storage.create_json(self.spark, self._note_path(version), manifest)
        self._update_catalog()

    def _update_catalog(self) -> int:
        """Sync the catalog with the latest manifest and return its version."""
        catalog_version = self._catalog_version()
        latest_version = self._latest_version(catalog_version)
        if catalog_version < latest_version:
            self._switch(self._folders(catalog_version), self._folders(latest_version))
            self._alter(f"SET {self._properties(latest_version)}")
        return latest_version

    def _catalog_version(self) -> int:
        """Return the version in the catalog, or 0 for an unpartitioned table created elsewhere."""
        if not self.spark.catalog.tableExists(self.name):
            self._create()
            return 0
        require_schema(self.spark.table(self.name).schema, self.schema)
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if _LOCATION_PROPERTY not in properties and (
            self.partition_by or self._has_partitions()
        ):
            raise ValueError(
                f"{self.name} has partitions of other origin; choose a new name"
            )
        if (
            properties.get(_LOCATION_PROPERTY, self._location_id())
            != self._location_id()
        ):
            raise ValueError(
                f"{self.name} is stored in another place than {self.location}"
            )
        return int(properties.get(_VERSION_PROPERTY, 0))

    def _has_partitions(self) -> bool:
        return any(
            column.isPartition for column in self.spark.catalog.listColumns(self.name)
        )

    def _create(self) -> None:
        """Register the table in the catalog, failing if its location has a different layout."""
        self._folders(self._latest_version())
        storage.create_folder(self.spark, f"{self.location}/{_NO_LOAD}")
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} {self._at(_NO_LOAD)} {self._properties(0)}"
        )

    def _switch(self, old_paths: dict[str, str], new_paths: dict[str, str]) -> None:
        """Run the DDL that moves the table between two versions. Each statement is idempotent."""
        if not self.partition_by:
            self._alter(f"SET {self._at(new_paths[_WHOLE_TABLE])}")
            return
        add_clauses = [
            f"{self._partition(key)} {self._at(new_paths[key])}"
            for key in new_paths.keys() - old_paths
        ]
        if add_clauses:
            self._alter("ADD IF NOT EXISTS " + " ".join(add_clauses))
        for key, old_path in old_paths.items():
            if key not in new_paths:
                self._alter(f"DROP IF EXISTS {self._partition(key)}")
            elif new_paths[key] != old_path:
                self._alter(f"{self._partition(key)} SET {self._at(new_paths[key])}")

    def _location_id(self) -> str:
        """Hash the location, since Spark redacts property values that look like URLs or secrets."""
        return uuid.uuid5(uuid.NAMESPACE_URL, self.location).hex

    def _properties(self, version: int) -> str:
        return (
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{self._location_id()}', "
            f"'{_VERSION_PROPERTY}' = '{version}')"
        )

    def _partition(self, key: str) -> str:
        return f"PARTITION ({self.partition_by} = {_quoted(key)})"

    def _at(self, relative_path: str) -> str:
        return "LOCATION " + _quoted(f"{self.location}/{relative_path}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
