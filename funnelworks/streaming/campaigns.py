"""Update campaign totals incrementally as API responses arrive."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.joins import salted_join
from funnelworks.plans.campaigns import successful_pull_totals, newest_totals
from funnelworks.sources.pulls import CAMPAIGN_KEY, CAMPAIGN_TOTALS
from funnelworks.streaming.job import StreamJob


class CampaignTotals(StreamJob):
    """Maintain each dashboard's campaign totals from the latest successful pull.

    Invalid or stale responses are ignored. Totals are stored for all campaigns, so a campaign
    added to the catalog appears immediately.
    """

    def __init__(self, spark: SparkSession, folder: str, campaigns: DataFrame) -> None:
        super().__init__(spark, folder)
        self._names = campaigns.select("campaign_id", "campaign_name")
        self._totals = self._table("totals", merge=newest_totals)

    def prepare(self, pulls: DataFrame) -> DataFrame:
        return successful_pull_totals(pulls)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.add_batch(newest_totals(batch_df), batch_id)

    def result(self) -> DataFrame:
        totals_with_names = salted_join(
            self._totals.read(), self._names, ["campaign_id"]
        )
        return totals_with_names.select(
            *CAMPAIGN_KEY, "campaign_name", "pull_id", *CAMPAIGN_TOTALS
        )
