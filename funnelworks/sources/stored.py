"""Versioned Parquet tables built on immutable files.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the table.
Every write therefore goes to a new folder, and a commit log tracks the folders in each version.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from funnelworks.operators.frames import empty_df
from funnelworks.sources.files import STRICT_READ_OPTIONS, CommitLog, Folder

# Compaction threshold for streaming writes: the number of same-generation folders in a partition.
FOLD_AT = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _CommitLogEntry:
    """A commit log entry. ``batch`` is the ID of the last committed micro-batch."""

    version: int = 0
    folders: Sequence[str] = ()
    schema: dict | None = None
    batch: int = -1


class StoredTable:
    """A Parquet table that commits every change atomically as a new version.

    A version is a list of folders, so unchanged partitions are shared with the previous version
    and all versions stay readable. Concurrent writers are not supported.

    Args:
        partition: A low-cardinality partition column, such as a date.
        merge: An aggregation that reduces rows to one per key. It must accept its own output, and
            a key must always map to the same partition.
        arrange: How to distribute rows across tasks for a partitioned write. By default, adaptive
            query execution coalesces small partitions and splits skewed ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition: str | None = None,
        merge: Transform | None = None,
        arrange: Transform | None = None,
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._log = CommitLog(spark, path)
        self._partition = partition
        self._merge = merge
        self._arrange = arrange or (lambda df: df.hint("rebalance", partition))

    @property
    def version(self) -> int:
        """The current version number, or 0 before the first write."""
        return self._log.last_version()

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._load().batch

    def folders(self, version: int | None = None) -> list[str]:
        """Return the folders that make up a version. Retention policies may delete any others."""
        return [f"{self._data}/{folder}" for folder in self._load(version).folders]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the current version."""
        return self._read(version, lambda df: df)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match one of the distinct ``keys`` on all key columns.

        ``keys`` must include the partition column so that other partitions can be pruned.
        """
        partition_filter = self._in_partitions_of(keys)
        return self._read(
            None,
            lambda df: _filter_by_keys(df.where(partition_filter), keys, "left_semi"),
        )

    def unknown(self, keys: DataFrame) -> DataFrame:
        """Return the ``keys`` not yet in the table. They must include the partition column."""
        if not self.version:
            return keys
        existing_keys = (
            self.read().where(self._in_partitions_of(keys)).select(*keys.columns)
        )
        return _filter_by_keys(keys, existing_keys, "left_anti")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(self._load(), self._write_files(df), df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        last_commit = self._load()
        new_folders = self._write_files(df)
        replaced_partitions = set(map(_get_partition, new_folders))
        unchanged_folders = [
            folder
            for folder in last_commit.folders
            if _get_partition(folder) not in replaced_partitions
        ]
        self._commit(last_commit, unchanged_folders + new_folders, df.schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without merging on write."""
        last_commit = self._load()
        self._commit(
            last_commit, [*last_commit.folders, *self._write_files(df)], df.schema
        )

    def upsert(self, changes: DataFrame) -> None:
        """Merge ``changes``, one row per key, into the affected partitions."""
        last_commit = self._load()
        folders = [*last_commit.folders, *self._write_files(changes)]
        if to_compact := _find_folders_to_compact(folders, 2):
            folders = self._fold(folders, to_compact, changes.schema)
        self._commit(last_commit, folders, changes.schema)

    def add_batch(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch with one row per key, skipping it if ``batch_id`` is already committed.

        ``batch_id`` defaults to the next ID. Batches are merged on read and compacted in tiers:
        every :data:`FOLD_AT` folders of one generation become one folder of the next. Write cost
        thus scales with the changes rather than the table size, and the number of folders grows
        only logarithmically.
        """
        last_commit = self._load()
        batch_id = last_commit.batch + 1 if batch_id is None else batch_id
        if batch_id <= last_commit.batch:
            return
        folders, generation = [*last_commit.folders, *self._write_files(changes)], 0
        while to_compact := _find_folders_to_compact(
            [f for f in folders if f.startswith(_generation_prefix(generation))],
            FOLD_AT,
        ):
            generation += 1
            folders = self._fold(folders, to_compact, changes.schema, generation)
        self._commit(last_commit, folders, changes.schema, batch_id)

    def _in_partitions_of(self, keys: DataFrame) -> Column:
        if not self._partition:
            return lit(True)
        partition_col = col(self._partition).cast("string")
        values = [row[0] for row in keys.select(partition_col).distinct().collect()]
        return partition_col.isin(values) | (
            partition_col.isNull() & lit(None in values)
        )

    def _load(self, version: int | None = None) -> _CommitLogEntry:
        entry = self._log.newest() if version is None else self._log.entry(version)
        return _CommitLogEntry(**entry or {})

    def _commit(
        self,
        last_commit: _CommitLogEntry,
        folders: list[str],
        schema: StructType,
        batch_id: int | None = None,
    ) -> None:
        batch_id = last_commit.batch if batch_id is None else batch_id
        self._log.commit(
            **asdict(
                _CommitLogEntry(
                    last_commit.version + 1, folders, schema.jsonValue(), batch_id
                )
            )
        )

    def _read(self, version: int | None, filter_rows: Transform) -> DataFrame:
        commit = self._load(version)
        if not commit.version:
            raise FileNotFoundError(f"nothing has been written to {self._data}")
        schema = StructType.fromJson(commit.schema)
        to_merge = _find_folders_to_compact(commit.folders, 2) if self._merge else set()
        df = filter_rows(self._read_files(set(commit.folders) - to_merge, schema))
        if to_merge:
            df = df.unionByName(
                self._merge(filter_rows(self._read_files(to_merge, schema)))
            )
        return df

    def _fold(
        self,
        folders: list[str],
        to_compact: set[str],
        schema: StructType,
        generation: int = 0,
    ) -> list[str]:
        df = self._read_files(to_compact, schema)
        compacted = self._write_files(
            self._merge(df) if self._merge else df, generation
        )
        return [folder for folder in folders if folder not in to_compact] + compacted

    def _read_files(self, folders: set[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_df(self._spark, schema)
        paths = (f"{self._data}/{folder}" for folder in sorted(folders))
        reader = self._spark.read.schema(schema).options(
            basePath=self._data, **STRICT_READ_OPTIONS
        )
        return reader.parquet(*paths).select(*schema.names)

    def _write_files(self, df: DataFrame, generation: int = 0) -> list[str]:
        name = _generation_prefix(generation) + uuid.uuid4().hex
        path = f"{self._data}/{name}"
        if not self._partition:
            df.write.parquet(path)
            return [name]
        self._arrange(df).write.partitionBy(self._partition).parquet(path)
        return [
            f"{name}/{child}"
            for child in Folder(self._spark, path).names()
            if "=" in child
        ]


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns]
    return df.join(
        keys.toDF(*(f"_{name}" for name in keys.columns)), join_conditions, how
    )


def _generation_prefix(generation: int) -> str:
    return f"write=g{generation}-"


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _find_folders_to_compact(folders: Sequence[str], min_folders: int) -> set[str]:
    """Return the folders of every partition that has at least ``min_folders`` folders."""
    counts = Counter(map(_get_partition, folders))
    return {
        folder for folder in folders if counts[_get_partition(folder)] >= min_folders
    }
