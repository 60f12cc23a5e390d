"""Incremental ingestion of new source files into the landing zone."""

from functools import partial

from funnelworks.runtime import run_concurrently
from funnelworks.sources.schemas import DATABASE_TABLES
from funnelworks.sources.tables import Sources

LANDED_TABLES = (*DATABASE_TABLES, "product_events", "form_responses", "api_pulls")


def land_new_arrivals(
    sources: Sources, folder: str, files_per_batch: int | None = None
) -> Sources:
    """Append each source's new files to ``<folder>/<table>`` and return sources for those paths.

    Blocks until every stream has processed all available data. Spark's file sink logs the files of
    each committed batch, so every row is written exactly once, even across restarts.
    """

    def ingest_table(table: str) -> str:
        path = f"{folder}/{table}"
        writer = sources.stream(table, files_per_batch).writeStream.format("parquet")
        writer = writer.option("checkpointLocation", f"{folder}/progress/{table}")
        writer.trigger(availableNow=True).start(path).awaitTermination()
        return path

    jobs = {table: partial(ingest_table, table) for table in LANDED_TABLES}
    return sources.replacing(**run_concurrently(sources.spark, jobs))
