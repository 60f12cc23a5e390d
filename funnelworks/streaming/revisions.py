"""Result tables that support upserts and deletes, stored as the changes between revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from funnelworks.operators.aggregates import latest_per_key
from funnelworks.sources.stored import StoredTable


class KeyedTable:
    """A table with one row per non-null key. Revisions write only inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._table = StoredTable(
            spark, path, merge=lambda df: latest_per_key(df, keys, ["revision"])
        )

    @property
    def revision(self) -> int:
        """The latest revision number, or -1 if none has been written."""
        return self._table.last_batch

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return (
            self._table.read()
            .where("content IS NOT NULL")
            .select(*self._keys, "content.*")
        )

    def restate(
        self, df: DataFrame, revision: int, within: DataFrame | None = None
    ) -> None:
        """Replace all rows, or only those matching the key values in ``within``, with ``df``."""
        content = struct(*df.drop(*self._keys).columns)
        changes = df.select(*self._keys, content.alias("content"))
        if self._table.version:
            stored_df = (
                self._table.read()
                if within is None
                else self._table.read_matching(within)
            )
            previous_df = stored_df.selectExpr(*self._keys, "content AS before")
            changes = changes.join(previous_df, self._keys, "full").where(
                "NOT (content <=> before)"
            )
        revision_df = changes.select(
            *self._keys, "content", lit(revision).alias("revision")
        )
        self._table.add_batch(revision_df, revision)
