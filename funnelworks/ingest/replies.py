"""Load stored API responses from external services into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, max_by, struct

from funnelworks.functions.rules import first_match
from funnelworks.functions.times import first_day_of
from funnelworks.launch import Launch
from funnelworks.operators.frames import union_all
from funnelworks.plans.campaigns import latest_daily_metrics, daily_history
from funnelworks.plans.leads import filter_since_launch_or_undated
from funnelworks.plans.services import newest_event_counts
from funnelworks.runtime import run_concurrently, materialize
from funnelworks.sources.pulls import (
    CAMPAIGN_KEY,
    CAMPAIGN_SERIES,
    PULL_ORDER,
    read_event_series,
    read_form_items,
    validate_pulls,
)
from funnelworks.sources.stored import StoredTable

ITEM_ORDER = (*PULL_ORDER, "item_index")


def validate_and_quarantine_pulls(pulls: DataFrame, store: str) -> DataFrame:
    """Validate each pull and write invalid ones, including the body, to ``<store>/quarantine``."""
    body_if_invalid = expr("IF(outcome = 'ok', NULL, body)")
    validated = materialize(validate_pulls(pulls).withColumn("body", body_if_invalid))
    _quarantine(validated.where("outcome <> 'ok'"), store)
    return validated.drop("body")


def load_form_pages(pulls: DataFrame, store: str, launch: Launch) -> DataFrame:
    """Append the responses from new pages to ``<store>/responses`` and return that table.

    Responses dated before the launch are filtered out, and no deduplication is applied. Invalid
    pages go to ``<store>/quarantine``.
    """
    responses = StoredTable(pulls.sparkSession, f"{store}/responses")
    new_pages = _filter_new_pulls(responses, pulls.where("endpoint = 'form_pages'"))
    items = filter_since_launch_or_undated(read_form_items(new_pages), launch)
    invalid_pages = validate_pulls(new_pages).where("outcome NOT IN ('ok', 'no_data')")
    write_tasks = {
        "responses": lambda: responses.append(items),
        "quarantine": lambda: _quarantine(invalid_pages, store),
    }
    run_concurrently(pulls.sparkSession, write_tasks)
    return responses.read()


def upsert_form_responses(
    initial: DataFrame, pulls: DataFrame, store: str
) -> DataFrame:
    """Upsert pulled pages into a table keyed by token and seeded from ``initial``.

    The latest pulled item for a token replaces the whole row, regardless of page load order.
    ``action`` reports whether a row was kept, replaced or inserted relative to the seed data. Each
    upsert writes only the items from new pages; these are periodically compacted with older rows.
    """
    table = StoredTable(pulls.sparkSession, store, merge=_get_latest_item_per_token)
    processed_pages = StoredTable(pulls.sparkSession, f"{store}/pages")
    new_pages = _filter_new_pulls(
        processed_pages, pulls.where("endpoint = 'form_pages'")
    )
    items = read_form_items(new_pages).where("token IS NOT NULL")
    updates = [items.withColumn("initial", lit(False))]
    if not table.version:
        updates.append(initial.withColumn("initial", lit(True)))
    table.add_batch(_get_latest_item_per_token(union_all(updates)))
    processed_pages.add_batch(new_pages.select("pull_id"))
    action = first_match(
        {"kept": col("pull_id").isNull(), "replaced": "initial"}, "inserted"
    )
    return table.read().select(*initial.columns, action.alias("action"))


def upsert_event_series(pulls: DataFrame, store: str) -> DataFrame:
    """Upsert the event service's daily counts. Newer pulls take precedence."""
    table = StoredTable(
        pulls.sparkSession, store, partition="month", merge=newest_event_counts
    )
    table.upsert(_with_month(newest_event_counts(read_event_series(pulls))))
    return table.read().select("segment", "event_name", "day", "n", "pull_id")


def upsert_campaign_history(pulls: DataFrame, store: str) -> DataFrame:
    """Upsert 45-day pulls into a persistent daily history of each dashboard's campaigns.

    Each metric value is stored with its source pull, so every series independently keeps its
    latest non-null value, regardless of load order.
    """
    table = StoredTable(
        pulls.sparkSession, store, partition="month", merge=_get_latest_campaign_metrics
    )
    table.upsert(_with_month(latest_daily_metrics(pulls)))
    return daily_history(table.read())


def _get_latest_item_per_token(items: DataFrame) -> DataFrame:
    value_cols = [name for name in items.columns if name not in ("token", "initial")]
    latest_item = max_by(struct(*value_cols), struct(*ITEM_ORDER)).alias("last")
    merged = items.groupBy("token").agg(
        latest_item, bool_or("initial").alias("initial")
    )
    return merged.select("token", "last.*", "initial")


def _get_latest_campaign_metrics(figures: DataFrame) -> DataFrame:
    latest_values = (F.max(name).alias(name) for name in CAMPAIGN_SERIES)
    return figures.groupBy("day", *CAMPAIGN_KEY, "month").agg(*latest_values)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", first_day_of("month", "day"))


def _quarantine(invalid_pulls: DataFrame, store: str) -> None:
    table = StoredTable(invalid_pulls.sparkSession, f"{store}/quarantine")
    table.append(_filter_new_pulls(table, invalid_pulls))


def _filter_new_pulls(table: StoredTable, pulls: DataFrame) -> DataFrame:
    if not table.version:
        return pulls
    return pulls.join(table.read().select("pull_id").distinct(), "pull_id", "left_anti")
