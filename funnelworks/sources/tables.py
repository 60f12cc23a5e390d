"""Batch and streaming readers for the source tables, using their declared schemas."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelworks.runtime import once
from funnelworks.sources.files import STRICT_READ_OPTIONS, Folder
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.stored import StoredTable

TableSource = str | DataFrame | Callable[[], DataFrame]


class Sources:
    """The source tables as attributes: ``sources.users`` reads ``<folder>/users.parquet``.

    That is a Parquet file, a folder of them, or a table that one of the loading jobs keeps. A
    table that lives elsewhere is passed by its name, as such a path, a DataFrame or a function
    that opens one, for instance over JDBC. Tables are opened on first use and only once, so all
    parts of a job see the same files.

    A column that was dropped or renamed upstream reads as null. With ``verify``, such a table
    fails to open instead, at the cost of reading one file's footer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        verify: bool = False,
        **overrides: TableSource,
    ) -> None:
        if unknown := sorted(overrides.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown source tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._verify = verify
        self._locations = {
            name: f"{self._folder}/{name}.parquet" for name in SCHEMAS
        } | overrides
        self._tables = {name: once(partial(self._open, name)) for name in SCHEMAS}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.read(name)

    def replacing(self, **overrides: TableSource) -> "Sources":
        """Return a copy with the given table sources overridden."""
        return Sources(
            self.spark, self._folder, verify=self._verify, **self._locations | overrides
        )

    def verified(self) -> "Sources":
        """Return a copy with ``verify`` enabled."""
        return Sources(self.spark, self._folder, verify=True, **self._locations)

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        return self._tables[name]()

    def several(self, *names: str) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, for passing to reports as keyword arguments."""
        return {name: self.read(name) for name in names}

    def streamable_path(self, name: str) -> str:
        """Return a table's path, raising unless it is plain Parquet. The files need not exist."""
        path = self._locations[name]
        if not isinstance(path, str) or StoredTable(self.spark, path).version:
            raise ValueError(
                f"{name} must be plain Parquet files to be read as a stream"
            )
        return path

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """The files of a plain Parquet table as a stream, each once, in the order they land."""
        path = self.streamable_path(name)
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **STRICT_READ_OPTIONS
        )
        # By default, Spark skips files with a timestamp over a week older than the latest file's.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(self.spark, path).is_file():
            # The file source only accepts folders and globs, so convert a single file to a glob.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        return reader.parquet(path)

    def _open(self, name: str) -> DataFrame:
        location = self._locations[name]
        schema = StructType.fromDDL(SCHEMAS[name])
        if not isinstance(location, str):
            return location() if callable(location) else location
        if (table := StoredTable(self.spark, location)).version:
            return table.read().select(*schema.names)
        # With an explicit schema, Spark would silently read an empty folder as an empty table.
        if not Folder(self.spark, location).has_data():
            raise FileNotFoundError(f"no data files of {name} at {location}")
        if self._verify:
            if missing := set(schema.names) - set(
                self.spark.read.parquet(location).columns
            ):
                raise OSError(f"{name} lacks the columns {', '.join(sorted(missing))}")
        return (
            self.spark.read.schema(schema)
            .options(**STRICT_READ_OPTIONS)
            .parquet(location)
        )
