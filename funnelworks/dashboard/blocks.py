"""Dashboard metric blocks, each projected from the dashboard's single row of fresh totals.

``totals`` comes from :func:`funnelworks.dashboard.figures.combine_totals`. A value is null when a
source it depends on is unavailable, in which case the snapshot merge retains the previous value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from funnelworks.dashboard.layout import (
    FUNNEL_STAGES,
    GUARDED_STAGES,
    MANUAL_METRICS,
    METRIC_KEY,
    QUIZ_SLICES,
)
from funnelworks.dashboard.quality import guard_reason, guarded_value
from funnelworks.functions.numbers import rate_pct, residual
from funnelworks.functions.rules import any_of
from funnelworks.launch import SIDES
from funnelworks.operators.frames import explode_records, union_all
from funnelworks.plans.accounts import STAGES
from funnelworks.plans.consults import VERDICT_CELLS
from funnelworks.plans.traffic import STEP_MEASURES
from funnelworks.plans.trials import COHORT_COUNTS

# The (started, finished) columns for each step. Registration finishes when an account is created.
_STEP_COLUMNS = {
    "quiz": ("opens.opened", "leads.completed"),
    "registration": ("traffic.reg_started", "funnel.accounts"),
    "otp": ("traffic.otp_sent", "traffic.otp_verified"),
    "name": ("traffic.name_started", "traffic.name_completed"),
}

# The (numerator, denominator) columns for each rate.
_RATE_COLUMNS = {
    "form": ("leads.completed", "opens.opened"),
    "activation": ("funnel.trials", "leads.eligible"),
    "booking": ("funnel.booked", "leads.eligible"),
    "app": ("funnel.installed", "leads.eligible"),
}


def with_last_values(totals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``last``, a small map of published values used as cohort tree and funnel fallbacks."""
    fallback_metrics = snapshot.where(
        col("block").isin("cohort", "funnel")
        & col("metric").isin(*FUNNEL_STAGES, *VERDICT_CELLS, *MANUAL_METRICS)
        & col("side").isin(*SIDES)
    )
    entry = struct(concat_ws("/", *METRIC_KEY), "metric_value")
    last_values = fallback_metrics.groupBy("segment").agg(
        map_from_entries(collect_list(entry)).alias("last")
    )
    return totals.join(last_values, "segment", "left")


def build_cohort_tree(totals: DataFrame) -> DataFrame:
    """Build the trial cohort tree from 16 fresh counts and four values carried forward.

    The six verdict cells are also carried forward if there are no verdicts to count. Such values
    are flagged as ``carried`` and default to 0 if never published. ``totals`` must come from
    :func:`with_last_values`.
    """
    records = [
        *(
            {"metric": name, "side": "new", "n": col(f"cohort.{name}")}
            for name in COHORT_COUNTS
        ),
        *(
            {"metric": c, "side": "new", "n": col(f"outcomes.{c}")}
            for c in VERDICT_CELLS
        ),
        *(
            {"metric": name, "side": side, "n": 0}
            for name in MANUAL_METRICS
            for side in SIDES
        ),
    ]
    metric, fresh = col("metric"), col("n")
    no_verdicts = expr(
        "cohort.trials IS NOT NULL AND coalesce(outcomes.reached, 0) = 0"
    )
    is_carried_forward = metric.isin(*MANUAL_METRICS) | (
        metric.isin(*VERDICT_CELLS) & no_verdicts
    )
    previous = zeroifnull(_last_published_value("cohort", metric, col("side")))
    return explode_records(totals, totals.columns, records).select(
        "segment",
        "metric",
        "side",
        when(is_carried_forward, previous).otherwise(fresh).alias("metric_value"),
        is_carried_forward.alias("carried"),
        fresh.alias("fresh"),
    )


def build_full_funnel(totals: DataFrame) -> DataFrame:
    """Build the 19-stage funnel, falling back to the last value for anomalous headline counts.

    These fallbacks are flagged as ``held``. ``not_eligible`` is derived from the guarded counts, so
    it can be negative. ``qualified`` retains its last value while no user has reached a consult.
    ``totals`` must come from :func:`with_last_values`.
    """
    counts = {
        "opened": _null_if_any_missing(["leads.completed"], "opens.opened"),
        "completed": col("leads.completed"),
        "eligible": col("leads.eligible"),
        "not_eligible": residual("leads.completed", "leads.eligible"),
        **{step: col(f"traffic.{step}") for step in STEP_MEASURES},
        "skipped_otp": residual(
            "traffic.reg_completed", "traffic.otp_verified", floor=0
        ),
        **{stage: col(f"funnel.{stage}") for stage in STAGES},
        "qualified": col("outcomes.qualified"),
    }
    stages = _explode_with_position(
        totals, "stage", {name: {"fresh": counts[name]} for name in FUNNEL_STAGES}
    )

    stage, fresh = col("stage"), col("fresh")
    previous = _last_published_value("funnel", stage)
    completed = guarded_value(
        counts["completed"], _last_published_value("funnel", "completed")
    )
    eligible = guarded_value(
        counts["eligible"], _last_published_value("funnel", "eligible")
    )
    guard_triggered = (
        stage.isin(*GUARDED_STAGES) & guard_reason(fresh, previous).isNotNull()
    )
    value = (
        when(guard_triggered, guarded_value(fresh, previous))
        .when(stage == "not_eligible", residual(completed, eligible))
        .when((stage == "qualified") & (col("outcomes.reached") == 0), previous)
        .otherwise(fresh)
    )
    return stages.select(
        "segment",
        "position",
        "stage",
        value.alias("metric_value"),
        guard_triggered.alias("held"),
        "fresh",
    )


def build_step_completion(totals: DataFrame) -> DataFrame:
    """Return started and finished counts per onboarding step. If either is null, both are."""
    steps = {
        step: {
            "started": _null_if_any_missing([end], start),
            "finished": _null_if_any_missing([start], end),
        }
        for step, (start, end) in _STEP_COLUMNS.items()
    }
    step_counts = _explode_with_position(totals, "step", steps)
    return step_counts.select("segment", "position", "step", "started", "finished")


def conversion_rates(totals: DataFrame) -> DataFrame:
    """Compute the four conversion percentages from unguarded counts. They only refresh together."""
    required_cols = ["funnel.accounts", "leads.completed", "opens.opened"]
    ratios = (
        {"rate": rate, "numerator": col(numerator), "denominator": col(denominator)}
        for rate, (numerator, denominator) in _RATE_COLUMNS.items()
    )
    pct = rate_pct(
        _null_if_any_missing(required_cols, "numerator"), "denominator"
    ).alias("pct")
    rates = explode_records(totals, totals.columns, ratios)
    return rates.select("segment", "rate", "numerator", "denominator", pct)


def build_eligibility_breakdown(totals: DataFrame) -> DataFrame:
    """Return lead counts for the six eligibility buckets. ``total`` includes leads outside them."""
    buckets = {bucket: {"n": col(f"leads.{bucket}")} for bucket in QUIZ_SLICES}
    return _explode_with_position(totals, "bucket", buckets).selectExpr(
        "segment", "position", "bucket", "n AS leads", "leads.completed AS total"
    )


def build_metric_updates(totals: DataFrame, funnel: DataFrame) -> DataFrame:
    """Union all blocks into the long format of the metrics table.

    ``funnel`` is the output of :func:`build_full_funnel`. The ``kept`` column flags values that
    could not be refreshed because a source is unavailable.
    """

    def to_metric_rows(
        df: DataFrame, block_name: str, metric: str, value_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "segment",
            f"'{block_name}' AS block",
            f"{metric} AS metric",
            "side" if "side" in df.columns else "'new' AS side",
            f"double({value_col}) AS metric_value",
            f"{'fresh' if 'fresh' in df.columns else value_col} IS NULL AS kept",
        )

    steps = build_step_completion(totals)
    return union_all(
        [
            to_metric_rows(
                build_cohort_tree(totals), "cohort", "metric", "metric_value"
            ),
            to_metric_rows(funnel, "funnel", "stage", "metric_value"),
            to_metric_rows(steps, "step_started", "step", "started"),
            to_metric_rows(steps, "step_finished", "step", "finished"),
            to_metric_rows(conversion_rates(totals), "rates", "rate", "pct"),
            to_metric_rows(
                build_eligibility_breakdown(totals), "quiz", "bucket", "leads"
            ),
            to_metric_rows(totals, "quiz", "'total'", "leads.completed"),
        ]
    )


def _last_published_value(
    block: str, metric: Column | str, side: Column | str = "new"
) -> Column:
    """Look up the last published value, or null. Key parts are Columns or string literals."""
    return col("last")[concat_ws("/", lit(block), lit(metric), lit(side))]


def _null_if_any_missing(required_cols: list[str], value_col: str) -> Column:
    """Return ``value_col``, or null if any of ``required_cols`` is null."""
    return when(~any_of(map(isnull, required_cols)), col(value_col))


def _explode_with_position(
    totals: DataFrame, label: str, entries: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Explode each dashboard's totals into a row per entry, adding its ``position`` and values."""
    records = (
        {"position": position, label: name, **values}
        for position, (name, values) in enumerate(entries.items(), start=1)
    )
    return explode_records(totals, totals.columns, records)
