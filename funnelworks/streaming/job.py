"""Base class for streaming jobs."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.runtime import temporary_intermediates
from funnelworks.sources.files import Folder
from funnelworks.sources.stored import StoredTable, Transform

logger = logging.getLogger(__name__)

_OWNER_FILE = "owner.json"


class StreamJob(ABC):
    """Update tables under ``folder`` from a stream, storing the checkpoint alongside them.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID, so
    :meth:`apply` must be idempotent wherever it was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        launch: Launch = DEFAULT_LAUNCH,
        by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._launch = launch
        self._by = list(by)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless filters and projections in the stream, so they push down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the report as of the last completed batch or :meth:`settle` call."""

    def settle(self) -> None:
        """Run post-processing that is too expensive for every batch, once per :meth:`catch_up`.

        For a long-running stream, call this whenever the result is needed.
        """

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run at a trigger interval such as "10 minutes"."""
        self.claim_folder()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        with temporary_intermediates(self._spark):
            self.settle()
        return self.result()

    def claim_folder(self) -> None:
        """Record this job as the folder's owner, raising if another job or config owns it."""
        launch = self._launch
        folder = Folder(self._spark, self._folder)
        launch_settings = [
            str(launch.start),
            launch.flow,
            launch.user_type,
            launch.test_domain,
        ]
        owner = json.dumps([type(self).__name__, *launch_settings, *self._by])
        if not folder.holds(_OWNER_FILE):
            folder.create_text(_OWNER_FILE, owner)
        if (stored_owner := folder.read_text(_OWNER_FILE)) != owner:
            raise ValueError(
                f"{self._folder} holds the state of {stored_owner}, not of {owner}"
            )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_intermediates(self._spark):
            self.apply(batch_df, batch_id)
        logger.info("applied batch %d to %s", batch_id, self._folder)

    def _table(
        self, name: str, partition: str | None = None, merge: Transform | None = None
    ) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._folder}/{name}", partition=partition, merge=merge
        )
