"""First-touch and last-touch attribution of sign-ups to marketing channels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from funnelworks.functions.times import interval_lit
from funnelworks.operators.frames import explode_records, union_all
from funnelworks.operators.joins import salted_join
from funnelworks.operators.skew import profile_keys
from funnelworks.operators.timelines import (
    PrecedingSum,
    NearestValue,
    with_window_measures,
)
from funnelworks.plans.traffic import SITE_VIEW, with_properties
from funnelworks.runtime import materialize

ATTRIBUTION_WINDOW = timedelta(days=30)

# Row types on a visitor's timeline, ordered so that both window bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = -1, 0, 1


def attribute_channels(
    accounts: DataFrame, events: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each account's touch count and first and last channel in the ``lookback`` window.

    A touch is a site view with a channel, and the window ends at sign-up. An account is linked to
    every visitor ever seen with its user id. Joining accounts to touches would be quadratic for
    shared browsers, so each account's window bounds are inserted into the visitor's timeline, and
    the results are derived from the running count and the nearest touch at each bound.
    """
    visitor_events = events.where("visitor_id IS NOT NULL")
    views = visitor_events.where(
        (col("event_name") == SITE_VIEW) & col("ts").isNotNull()
    )
    links = visitor_events.where("user_id IS NOT NULL").select("user_id", "visitor_id")
    timeline = with_window_measures(
        materialize(
            union_all(
                [
                    _build_touchpoints(views),
                    _build_window_bounds(accounts, links, lookback),
                ]
            )
        ),
        ["visitor_id"],
        ["ts", "kind", "id"],
        {
            "earlier": PrecedingSum("n"),
            "previous": NearestValue("touch", after=False),
            "next": NearestValue("touch", after=True),
        },
    )

    kind = col("kind")
    ts = col("ts")
    interval = interval_lit(lookback)
    first = when((kind == _OPENS) & (col("next.ts") <= ts + interval), col("next"))
    last = when(
        (kind == _CLOSES) & (col("previous.ts") >= ts - interval), col("previous")
    )
    signed_count = when(kind == _OPENS, -col("earlier")).otherwise(col("earlier"))
    bounds = timeline.where(kind != _TOUCH).select(
        col("id").alias("user_id"),
        signed_count.alias("n"),
        first.alias("first"),
        last.alias("last"),
    )
    return (
        union_all([bounds, accounts.select("user_id")])
        .groupBy("user_id")
        .agg(
            zeroifnull(F.sum("n")).alias("touches"),
            F.min("first")["channel"].alias("first_channel"),
            F.max("last")["channel"].alias("last_channel"),
        )
    )


def _build_touchpoints(views: DataFrame) -> DataFrame:
    with_channel = with_properties(views, ["channel"]).where("channel IS NOT NULL")
    return with_channel.select(
        "visitor_id",
        "ts",
        lit(_TOUCH).alias("kind"),
        col("event_id").alias("id"),
        lit(1).alias("n"),
        struct("ts", "event_id", "channel").alias("touch"),
    )


def _build_window_bounds(
    accounts: DataFrame, links: DataFrame, lookback: timedelta
) -> DataFrame:
    signups = accounts.select("user_id", "created_at")
    profile = profile_keys(links, ["user_id"])
    visitors = salted_join(links.distinct(), signups, ["user_id"], profile=profile)
    bounds = [
        {"ts": col("created_at") - interval_lit(lookback), "kind": _OPENS},
        {"ts": col("created_at"), "kind": _CLOSES},
    ]
    return explode_records(
        visitors.withColumnRenamed("user_id", "id"), ["visitor_id", "id"], bounds
    )
