"""Entry points that train and apply the models on a folder of source tables.

``store`` is the path where a risk model is saved. An existing model is reused without retraining.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelworks.functions.times import timestamp_lit
from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.models import cases, clusters, forecast
from funnelworks.models.risk import RiskModel
from funnelworks.plans.population import filter_flow_population
from funnelworks.runtime import materialize, new_scratch_path
from funnelworks.sources.tables import Sources

# Risk models train on examples before this date and score those on or after it.
SCORING_FROM = date(2026, 11, 1)


def no_show_model(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
    split: date = SCORING_FROM,
) -> DataFrame:
    """Train the no-show model and score meetings from ``split`` onward, including upcoming ones."""
    scored = _train_and_score(
        RiskModel(spark, store or new_scratch_path(spark, "no-show-model")),
        cases.build_no_show_dataset(Sources(spark, folder).meetings, launch),
        cases.NO_SHOW_FEATURES,
        is_earlier=col("starts_at") < timestamp_lit(split),
    )
    return scored.selectExpr("meeting_id", "outcome AS no_show", "risk")


def trial_cancel_model(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    store: str | None = None,
    split: date = SCORING_FROM,
) -> DataFrame:
    """Train the cancellation model on each trial's first three days and score later trials."""
    tables = Sources(spark, folder).several(
        "subscriptions", "users", "meetings", "device_tokens"
    )
    scored = _train_and_score(
        RiskModel(spark, store or new_scratch_path(spark, "cancellation-model")),
        cases.build_cancellation_dataset(**tables, launch=launch),
        cases.CANCELLATION_FEATURES,
        is_earlier=col("created_at") < timestamp_lit(split),
    )
    return scored.selectExpr("subscription_id", "outcome AS cancelled", "risk")


def signup_forecast(
    spark: SparkSession, folder: str, launch: Launch = DEFAULT_LAUNCH
) -> DataFrame:
    """Backtest each segment's sign-up forecast against actuals for the last 14 full days."""
    accounts = filter_flow_population(Sources(spark, folder).users, launch)
    cutoff_date = launch.today - timedelta(days=forecast.HORIZON_DAYS + 1)
    return forecast.forecast_signups(accounts, launch.start, cutoff_date)


def visitor_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group visitors into six clusters by activity, numbered from least to most active."""
    activity = materialize(
        clusters.count_visitor_activity(Sources(spark, folder).product_events)
    )
    assignments = clusters.assign_clusters(activity, clusters.fit_centroids(activity))
    return assignments.select("visitor_id", "events", "cluster")


def _train_and_score(
    model: RiskModel, dataset: DataFrame, features: Iterable[str], is_earlier: Column
) -> DataFrame:
    if not model.version:
        dataset = materialize(dataset)
        model.train(dataset.where(is_earlier), features)
    return model.score(dataset.where(~is_earlier))
