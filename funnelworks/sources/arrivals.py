"""Incremental file ingestion for batch jobs: read only a table's unprocessed files."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from funnelworks.sources.files import STRICT_READ_OPTIONS
from funnelworks.sources.stored import StoredTable


@contextmanager
def new_arrivals(table: DataFrame, ledger: str) -> Iterator[DataFrame]:
    """Yield the rows from a Parquet table's files that were added or modified since the last run.

    Files are recorded in the ``ledger`` directory only after the block succeeds, so they are
    reprocessed after a failure. Unlike a streaming checkpoint, the ledger is not tied to one
    source directory.
    """
    spark = table.sparkSession
    processed_files = StoredTable(table.sparkSession, ledger)
    if not (paths := [unquote(path) for path in table.inputFiles()]):
        yield table
        return
    files = spark.read.format("binaryFile").load(paths)
    new_files = processed_files.unknown(
        files.select("path", "length", "modificationTime")
    )
    if not (paths := [row.path for row in new_files.collect()]):
        yield table.limit(0)
        return
    yield spark.read.schema(table.schema).options(**STRICT_READ_OPTIONS).parquet(*paths)
    processed_files.add_batch(new_files)
