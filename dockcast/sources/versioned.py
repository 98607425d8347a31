"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old rows before the new ones exist, and retrying an append
creates duplicates. Instead, each write goes to a new folder and then commits a small manifest listing the
table's folders. A writer deletes its own folders once they are superseded. It never deletes folders from
earlier runs; ``unused_folders`` lists those for separate cleanup.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePath
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockcast.errors import NoTableError
from dockcast.session import create_small_dataframe
from dockcast.sources.storage import Folder, Journal, remove_owned_folder

# Seconds to retain a superseded folder so that in-flight reads can finish.
GRACE_SETTING = "spark.dockcast.graceSeconds"
DEFAULT_GRACE_SECONDS = 600
MAX_PARTITION_FOLDERS = 8

_DATA_FOLDER = "_data"
_COMPACTED_SUFFIX = "-gathered"
_PARTITION_COLUMN = "period"
_VERSION_COLUMN = "table_version"
_UNPARTITIONED_KEY = ""


class Load(NamedTuple):
    """Idempotency key for a batch of rows, which lets a table skip loads it has already committed.

    Load numbers increase monotonically per source, like streaming batch IDs.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot: the schema, folders by partition, latest load per source and key columns.

    ``plain`` is set for an ``OutputTable``, whose data files are moved to the table root.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    plain: bool = False

    def includes(self, load_id: Load | None) -> bool:
        return (
            load_id is not None
            and load_id.source in self.loads
            and self.loads[load_id.source] >= load_id.number
        )

    def only(self, partitions: Sequence[str] | None) -> dict[str, list[str]]:
        return {
            name: folders
            for name, folders in self.folders.items()
            if partitions is None or name in partitions
        }

    def without(self, partitions: Sequence[str]) -> "Version":
        return replace(
            self,
            folders={
                name: paths
                for name, paths in self.folders.items()
                if name not in partitions
            },
        )

    def followed_by(self, *load_ids: Load | None) -> "Version":
        return replace(
            self,
            number=self.number + 1,
            loads=self.loads | dict(filter(None, load_ids)),
        )


class VersionedTable:
    """A table that supports a single writer and any number of concurrent readers.

    ``partition_by`` gives each row's calendar period as a string. ``sort_by`` sorts rows within each file so
    that lookups can skip row groups. ``check`` validates newly written rows and may raise to abort the commit.
    If ``key`` is set, appends are upserts on that key, which must determine the partition.

    By default writes do not shuffle, so each task writes a file to every partition it has rows for. To avoid
    many small files, set ``gather`` to rebalance each partition's rows into evenly sized chunks first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        gather: bool = False,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._check = check
        self._gather = gather
        self._key = list(key)
        self._root = Folder(spark, self.path)
        self._journal = Journal(spark, f"{self.path}/_versions")
        # Folders created by this writer: folder -> partition folder -> time superseded (None while in use).
        self._made: dict[str, dict[str, float | None]] = {}

    def version(self) -> Version:
        number = self._journal.last_number()
        return Version(**self._journal.read(number)) if number else Version()

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def partitions(self) -> list[str]:
        return sorted(self.version().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, at most one per calendar period."""
        return sorted(
            row[0] for row in df.select(self._partition_by).distinct().collect()
        )

    def folders(self, partitions: Sequence[str] | None = None) -> list[str]:
        """Return the Parquet folders of the current version, for external readers.

        Until a keyed table is compacted, readers must keep the row with the highest ``table_version`` per key.
        """
        version = self.version()
        return [self.path] if version.plain else self._paths(version.only(partitions))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier versions and interrupted writes. Call only while no job is writing."""
        return sorted(
            set(self._paths(self._folders_on_storage()))
            - set(self._paths(self.version().folders))
        )

    def file_counts(self) -> dict[str, int]:
        """Count the data files in storage for each partition, including unreferenced files."""
        stored = self._folders_on_storage()
        return {
            name: sum(len(self._root.file_sizes(folder)) for folder in stored[name])
            for name in stored
        }

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only some partitions. It is isolated from writes for the grace period."""
        version = self.version()
        if version.schema is None:
            raise NoTableError(f"Nothing has been written to {self.path}.")
        return self._rows(version, version.only(partitions))

    def create(self, schema: str | StructType) -> "VersionedTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(Version(1, struct_type.jsonValue()))
        return self

    def replace(
        self, df: DataFrame, load_id: Load | None = None, plain: bool = False
    ) -> None:
        """Overwrite the table with ``df`` and reset its load history."""
        current = self.version()
        if not current.includes(load_id):
            self._add(Version(current.number, plain=plain), df, load_id, self._gather)

    def append(self, df: DataFrame, load_id: Load | None = None) -> None:
        """Append ``df`` to the table, or upsert it if the table has a key."""
        self.replace_partitions(df, (), load_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[str], load_id: Load | None = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``.

        If a partition then has too many folders, its newest folders of similar size are merged. This size-tiered
        compaction rewrites each row only a logarithmic number of times, however many small loads follow.
        """
        current = self.version()
        if not current.includes(load_id):
            folders = self._add(
                current.without(partitions), df, load_id, self._gather
            ).folders
            fragmented_partitions = [
                name for name in folders if len(folders[name]) > MAX_PARTITION_FOLDERS
            ]
            self._merge(
                {
                    name: self._newest_of_like_size(folders[name])
                    for name in fragmented_partitions
                }
            )

    def drop_partitions(self, partitions: Sequence[str], *load_ids: Load) -> None:
        """Drop the given partitions without reading or rewriting any rows."""
        current = self.version()
        if current.without(partitions) != current:
            self._publish(current.without(partitions).followed_by(*load_ids))

    def compact(self) -> None:
        """Compact each partition that has multiple files and has changed since its last compaction."""

        def is_compact(folders: list[str]) -> bool:
            return len(folders) == 1 and (
                _COMPACTED_SUFFIX in folders[0]
                or len(self._root.file_sizes(folders[0])) == 1
            )

        self._merge(
            {
                name: folders
                for name, folders in self.version().folders.items()
                if not is_compact(folders)
            }
        )

    def reclaim(self, grace_seconds: float) -> None:
        """Delete folders created by this writer that were superseded at least ``grace_seconds`` ago."""
        cutoff = time.monotonic() - grace_seconds
        for folder, superseded_at in list(self._made.items()):
            for partition_folder in [
                path
                for path, ts in superseded_at.items()
                if ts is not None and ts <= cutoff
            ]:
                remove_owned_folder(self.spark, f"{self.path}/{partition_folder}")
                del superseded_at[partition_folder]
            if not superseded_at:
                remove_owned_folder(self.spark, f"{self.path}/{folder}")
                del self._made[folder]

    def _newest_of_like_size(self, folders: list[str]) -> list[str]:
        sizes = [sum(self._root.file_sizes(folder)) for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _merge(self, folders_to_merge: dict[str, list[str]]) -> None:
        if folders_to_merge:
            current = self.version()
            retained = {
                name: current.folders[name][: -len(paths)]
                for name, paths in folders_to_merge.items()
            }
            base = replace(
                current,
                folders={
                    name: paths
                    for name, paths in (current.folders | retained).items()
                    if paths
                },
            )
            self._add(base, self._rows(current, folders_to_merge), None, gather=True)

    def _add(
        self, current: Version, df: DataFrame, load_id: Load | None, gather: bool
    ) -> Version:
        folder = (
            f"{_DATA_FOLDER}/{uuid.uuid4().hex}{_COMPACTED_SUFFIX if gather else ''}"
        )
        key = self._key or current.key
        self._write(
            df.withColumn(_VERSION_COLUMN, F.lit(current.number)) if key else df,
            folder,
            gather,
        )
        new_folders = self._partition_folders(folder)
        if not current.plain:
            self._made[folder] = {
                partition_folder: None for [partition_folder] in new_folders.values()
            }
        if self._check:
            self._check(self._scan(self._paths(new_folders), df.schema))
        folders = current.folders | {
            name: current.folders.get(name, []) + paths
            for name, paths in new_folders.items()
        }
        version = replace(
            current.followed_by(load_id),
            schema=df.schema.jsonValue(),
            folders=folders,
            key=key,
        )
        self._publish(version)
        return version

    def _write(self, df: DataFrame, folder: str, gather: bool) -> None:
        partition_columns = (
            {}
            if self._partition_by is None
            else {_PARTITION_COLUMN: self._partition_by}
        )
        partitioned_df = (
            df.withColumns(partition_columns).hint("rebalance", *partition_columns)
            if gather
            else df.withColumns(partition_columns)
        )
        sorted_df = (
            partitioned_df.sortWithinPartitions(*partition_columns, *self._sort_by)
            if self._sort_by
            else partitioned_df
        )
        sorted_df.write.partitionBy(list(partition_columns)).parquet(
            f"{self.path}/{folder}"
        )

    def _partition_folders(self, folder: str) -> dict[str, list[str]]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        if any(name.endswith(".parquet") for name in names):
            return {_UNPARTITIONED_KEY: [folder]}
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in names
        }

    def _folders_on_storage(self) -> dict[str, list[str]]:
        folders_by_partition = {}
        for data_folder in Folder(self.spark, f"{self.path}/{_DATA_FOLDER}").names():
            for name, folders in self._partition_folders(
                f"{_DATA_FOLDER}/{data_folder}"
            ).items():
                folders_by_partition.setdefault(name, []).extend(folders)
        return folders_by_partition

    def _paths(
        self, folders: dict[str, list[str]], folder_slice: slice = slice(None)
    ) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for name in sorted(folders)
            for folder in folders[name][folder_slice]
        ]

    def _rows(self, version: Version, folders: dict[str, list[str]]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.plain:
            # An interrupted writer may have moved only some of the files to the table root.
            [folder] = version.folders[_UNPARTITIONED_KEY]
            return self._scan(
                [f"{self.path}/{{{folder}/,{PurePath(folder).name}.}}*.parquet"], schema
            )
        if not (version.key and (change_paths := self._paths(folders, slice(1, None)))):
            return self._scan(self._paths(folders), schema)
        recency_rank = F.row_number().over(
            Window.partitionBy(*version.key).orderBy(F.desc(_VERSION_COLUMN))
        )
        changes_df = self._scan(
            change_paths, StructType(list(schema)).add(_VERSION_COLUMN, "integer")
        )
        latest_df = (
            changes_df.withColumn(_VERSION_COLUMN, recency_rank)
            .filter(F.col(_VERSION_COLUMN) == 1)
            .drop(_VERSION_COLUMN)
        )
        return latest_df.unionByName(
            self._scan(self._paths(folders, slice(1)), schema).join(
                changes_df, version.key, "anti"
            )
        )

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _publish(self, version: Version) -> None:
        self._journal.write(version.number, asdict(version))
        in_use = {folder for folders in version.folders.values() for folder in folders}
        for superseded_at in self._made.values():
            superseded_at.update(
                {
                    path: time.monotonic()
                    for path in superseded_at.keys() - in_use
                    if superseded_at[path] is None
                }
            )
        self.reclaim(
            float(self.spark.conf.get(GRACE_SETTING, str(DEFAULT_GRACE_SECONDS)))
        )


class OutputTable:
    """A job output that is always fully overwritten. Any Parquet reader sees exactly the current rows at its path.

    New files are moved to the table root only after all of them are written and validated. Superseded files are
    moved back to their hidden folder and retained there, so any in-flight read of them must be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        check: Callable[[DataFrame], None] | None = None,
    ):
        self._table = VersionedTable(spark, path, check=check)
        self._root = Folder(spark, path)
        self.path = self._table.path

    def includes(self, load_id: Load | None) -> bool:
        """Return whether the load is already committed. If so, finish any interrupted move to the table root."""
        is_committed = self._table.version().includes(load_id)
        if is_committed:
            self._bring_up_files()
        return is_committed

    def replace(self, df: DataFrame, load_id: Load | None = None) -> None:
        if not self.includes(load_id):
            self._table.replace(df, load_id, plain=True)
            self._bring_up_files()

    def read(self) -> DataFrame:
        return self._table.read()

    def _bring_up_files(self) -> None:
        [current_folder] = self._table.version().folders[_UNPARTITIONED_KEY]
        for published_name in self._root.names():
            source_folder, _, name = published_name.partition(".")
            if f"{_DATA_FOLDER}/{source_folder}" != current_folder and self._root.has(
                f"{_DATA_FOLDER}/{source_folder}"
            ):
                self._root.move(
                    published_name, f"{_DATA_FOLDER}/{source_folder}/{name}"
                )
        for name in Folder(self._table.spark, f"{self.path}/{current_folder}").names():
            self._root.move(
                f"{current_folder}/{name}", f"{PurePath(current_folder).name}.{name}"
            )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table, falling back to plain Parquet for externally written data."""
    table = VersionedTable(spark, path)
    try:
        return table.read() if table.exists() else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise NoTableError(f"There is no table at {path}.") from error
        raise


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``OutputTable`` at ``path`` with ``df`` and return the stored rows."""
    table = OutputTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
