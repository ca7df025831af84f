"""Versioned Parquet storage for job output, with atomic multi-table commits.

Overwriting a Parquet folder in place loses data if the job fails or is also reading from it.
Instead, every write goes to a new folder, and a commit publishes a small versioned manifest that
lists the folders of each table::

    <location>/<table>/<write id>/[_part=<partition>/]*.parquet
    <location>/_versions/<version>/manifest.json

This module never deletes data; ``Store.unused_folders`` lists candidates for retention cleanup.
"""

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract
from pyspark.sql.types import StructType

from spanwise.sources.files import HadoopFileSystem

VERSIONS = "_versions"
DEFAULT_PARTITION = "none"

_PARTITION_COLUMN = "_part"

# An append triggers compaction when a partition has too many folders below the target size.
_TARGET_FOLDER_BYTES = 1024**3
_MAX_SMALL_FOLDERS = 8

_logger = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """A concurrent writer committed first. Reopen the store and retry on the latest version."""


class _Folder(NamedTuple):
    table: str
    part: str | None
    path: str
    size: int


def partition_name(partition_col: Column) -> Column:
    """Return a row's partition name. ``partition_col`` must be a date, number or simple word."""
    return coalesce(partition_col.cast("string"), lit(DEFAULT_PARTITION))


class Store:
    """The last committed snapshot of a location's tables, plus this instance's staged writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._files = HadoopFileSystem(spark, self.location)
        self.version = self._newest_version()
        manifest = self._manifest(self.version) if self.version else {}
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._folders = [_Folder(**entry) for entry in manifest.get("folders", [])]
        self._pinned: dict[str, str] = manifest.get("pinned", {})
        self.buckets: dict[str, int] = manifest.get("buckets", {})
        self.last_batch: int = manifest.get("last_batch", -1)
        self._changed = False

    def __contains__(self, table: str) -> bool:
        return table in self._schemas

    def size(self, table: str) -> int:
        """Return the size of the table's files in bytes, or 0 if the table doesn't exist."""
        return sum(folder.size for folder in self._select(table))

    def has_parts(self, table: str) -> bool:
        """Return whether the table has partitions that can be overwritten individually."""
        return any(folder.part is not None for folder in self._select(table))

    def parts(self, table: str) -> set[str]:
        """Return the table's partition names."""
        return {folder.part for folder in self._select(table)} - {None}

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._scan(self._select(table, partitions), self._schema(table))

    def create_view(self, table: str, name: str, temporary: bool = False) -> None:
        """Create SQL view ``name`` over the committed table. Recreate it to see later commits."""
        if self._changed:
            raise RuntimeError(f"{self.location} has writes that aren't committed")
        schema = self._schema(table)
        paths = [folder.path for folder in self._select(table)]
        columns = [
            f"CAST({_quote_identifier(f.name) if paths else 'NULL'} AS {f.dataType.simpleString()})"
            f" AS {_quote_identifier(f.name)}"
            for f in schema
        ]
        path_glob = _quote_identifier(f"{self.location}/{table}/{{{','.join(paths)}}}")
        self.spark.sql(
            f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW "
            f"{'.'.join(map(_quote_identifier, name.split('.')))} AS SELECT {', '.join(columns)} "
            + (f"FROM parquet.{path_glob}" if paths else "WHERE false")
        )

    def pin(self, **options: object) -> None:
        """Record options that affect the stored data; raise if they differ from recorded values."""
        for name, value in options.items():
            if self._pinned.setdefault(name, str(value)) != str(value):
                pinned_option = f"{name}={self._pinned[name]}"
                raise ValueError(
                    f"{self.location} was built with {pinned_option}, not {value}"
                )

    def append(
        self, table: str, df: DataFrame, partition_col: Column | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the rows as written.

        Small folders are compacted as they accumulate, so the folder count scales with table size
        rather than with the number of appends.
        """
        self._check_fit(table, df, in_parts=partition_col is not None)
        folders = self._write(table, df, partition_col)
        written_df = self._scan(folders, df.schema)
        if table not in self or not written_df.isEmpty():
            self._swap(table, df, old=[], new=folders)
            groups = [
                group
                for group in self._small_folders(table)
                if len(group) > _MAX_SMALL_FOLDERS
            ]
            self._merge(
                table,
                [
                    folder
                    for group in groups
                    for folder in _select_compaction_candidates(group)
                ],
            )
        return written_df

    def compact(self, table: str) -> None:
        """Compact all small folders within each partition of a table."""
        groups = [group for group in self._small_folders(table) if len(group) > 1]
        self._merge(table, [folder for group in groups for folder in group])

    def replace(
        self, table: str, df: DataFrame, partition_col: Column | None = None
    ) -> None:
        """Overwrite the table with ``df``, partitioned by ``partition_col`` if given."""
        self._swap(
            table,
            df,
            old=self._select(table),
            new=self._write(table, df, partition_col),
        )

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str],
    ) -> None:
        """Overwrite the given partitions with their rows from ``df``, leaving others untouched."""
        self._check_fit(table, df, in_parts=True)
        new_folders = self._write(
            table,
            df.where(partition_name(partition_col).isin(list(partitions))),
            partition_col,
        )
        self._swap(table, df, old=self._select(table, partitions), new=new_folders)

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically commit all staged writes, recording the micro-batch ID if given.

        Concurrent writers require atomic folder renames. On an object store, run only one writer
        per location.
        """
        if not self._changed:
            return
        writer_id, version = uuid4().hex, self.version + 1
        manifest = {
            "writer": writer_id,
            "last_batch": self.last_batch if batch_id is None else batch_id,
            "pinned": self._pinned,
            "buckets": self.buckets,
            "schemas": self._schemas,
            "folders": [folder._asdict() for folder in self._folders],
        }
        staging_dir = f"{self.location}/{VERSIONS}/draft-{writer_id}"
        self._files.create_text(f"{staging_dir}/manifest.json", json.dumps(manifest))
        # The rename is atomic and never replaces a non-empty folder, so only one writer succeeds.
        self._files.rename(staging_dir, self._version_folder(version))
        if self._manifest(version)["writer"] != writer_id:
            raise CommitConflict(
                f"version {version} of {self.location} is already taken"
            )
        self.version, self.last_batch, self._changed = (
            version,
            manifest["last_batch"],
            False,
        )
        sizes = ", ".join(
            f"{table} {self.size(table):,} bytes" for table in self._schemas
        )
        _logger.info("committed version %d of %s: %s", version, self.location, sizes)

    def unused_folders(self) -> list[str]:
        """List data folders this version doesn't reference: superseded, orphaned or in progress."""
        referenced = {
            (folder.table, folder.path.split("/")[0]) for folder in self._folders
        }
        return sorted(
            f"{self.location}/{table}/{name}"
            for table in self._schemas
            for name in self._files.names(f"{self.location}/{table}")
            if (table, name) not in referenced
        )

    def _select(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[_Folder]:
        return [
            folder
            for folder in self._folders
            if folder.table == table
            and (partitions is None or folder.part in partitions)
        ]

    def _schema(self, table: str) -> StructType:
        if table not in self:
            raise LookupError(f"{self.location} has no table {table!r}")
        return StructType.fromJson(self._schemas[table])

    def _scan(self, folders: list[_Folder], schema: StructType) -> DataFrame:
        paths = [f"{self.location}/{folder.table}/{folder.path}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _small_folders(self, table: str) -> list[list[_Folder]]:
        folders_by_partition = defaultdict(list)
        for folder in self._select(table):
            if folder.size < _TARGET_FOLDER_BYTES:
                folders_by_partition[folder.part].append(folder)
        return list(folders_by_partition.values())

    def _merge(self, table: str, folders: list[_Folder]) -> None:
        if not folders:
            return
        df = self._scan(folders, self._schema(table))
        if self.has_parts(table):
            partition_col = regexp_extract(
                "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
            )
            compacted_folders = self._write(table, df, partition_col)
        else:
            compacted_folders = self._write(table, df.hint("rebalance"), None)
        self._swap(table, df, old=folders, new=compacted_folders)

    def _write(
        self, table: str, df: DataFrame, partition_col: Column | None
    ) -> list[_Folder]:
        root = f"{self.location}/{table}"
        write_id = uuid4().hex
        if partition_col is None:
            df.write.parquet(f"{root}/{write_id}")
            paths = {None: write_id}
        else:
            # Rebalance to write few files per partition while still splitting large partitions.
            rebalanced_df = df.withColumn(
                _PARTITION_COLUMN, partition_name(partition_col)
            ).hint("rebalance", _PARTITION_COLUMN)
            rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{root}/{write_id}"
            )
            paths = {
                subdir.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_id}/{subdir}"
                for subdir in self._files.names(f"{root}/{write_id}")
                if subdir.startswith(f"{_PARTITION_COLUMN}=")
            }
        return [
            _Folder(table, partition, path, self._files.size(f"{root}/{path}"))
            for partition, path in paths.items()
        ]

    def _check_fit(self, table: str, df: DataFrame, in_parts: bool) -> None:
        """Raise if a write's schema or partitioning doesn't match the table's existing files."""
        if not self._select(table):
            return
        expected_schema = self._schema(table)
        if {
            field.name: field.dataType.simpleString() for field in expected_schema
        } != dict(df.dtypes):
            actual_schema = df.schema.simpleString()
            raise ValueError(
                f"{table} holds {expected_schema.simpleString()}, not {actual_schema}"
            )
        if self.has_parts(table) != in_parts:
            raise ValueError(f"{table} is {'not ' if in_parts else ''}stored in parts")

    def _swap(
        self, table: str, df: DataFrame, old: list[_Folder], new: list[_Folder]
    ) -> None:
        replaced = set(old)
        self._folders = [
            folder for folder in self._folders if folder not in replaced
        ] + new
        self._schemas[table] = df.schema.jsonValue()
        self._changed = True

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_folder(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_folder(self, version: int) -> str:
        return f"{self.location}/{VERSIONS}/{version:010d}"

    def _manifest(self, version: int) -> dict:
        return json.loads(
            self._files.read_text(f"{self._version_folder(version)}/manifest.json")
        )


def _select_compaction_candidates(folders: list[_Folder]) -> list[_Folder]:
    """Exclude folders larger than all smaller ones combined, to limit write amplification."""
    candidates = sorted(folders, key=lambda folder: folder.size)
    while len(candidates) > 2 and candidates[-1].size > sum(
        folder.size for folder in candidates[:-1]
    ):
        candidates.pop()
    return candidates


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish(df: DataFrame, location: str, table: str) -> DataFrame:
    """Overwrite one table in a store, commit, and return the committed table."""
    store = Store(df.sparkSession, location)
    store.replace(table, df)
    store.commit()
    return store.read(table)
