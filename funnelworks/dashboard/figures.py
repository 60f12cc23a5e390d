"""Compute a run's fresh metrics. Each builder reads its own sources, which isolates failures."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from funnelworks.dashboard import feeds
from funnelworks.dashboard.notes import build_failed_feed_notes, build_failed_pull_notes
from funnelworks.dashboard.scope import Scope
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, conditional_counts
from funnelworks.plans.accounts import STAGES, account_funnel
from funnelworks.plans.campaigns import campaign_report, catalog_per_dashboard
from funnelworks.plans.consults import OUTCOME_COUNTS, consult_outcomes, with_verdicts
from funnelworks.plans.leads import BUCKETS, bucket_counts, classify_leads
from funnelworks.plans.meetings import summarize_meetings
from funnelworks.plans.milestones import milestone_counts
from funnelworks.plans.population import filter_flow_population
from funnelworks.plans.services import form_opens, pulled_traffic
from funnelworks.plans.traffic import MEASURES, STEP_MEASURES, Measure, daily_traffic
from funnelworks.plans.trials import (
    COHORT_COUNTS,
    trial_cohort,
    trial_members,
    summarize_trials,
)
from funnelworks.runtime import checkpoint, run_concurrently, materialize, once
from funnelworks.sources.schemas import FACT_TABLES
from funnelworks.sources.tables import Sources

logger = logging.getLogger(__name__)

# The counts that each builder adds to a dashboard's totals.
_TOTALS_BY_BUILDER = {
    "cohort": tuple(COHORT_COUNTS),
    "outcomes": tuple(OUTCOME_COUNTS),
    "funnel": STAGES,
    "opens": ("opened",),
    "leads": ("completed", *BUCKETS),
    "traffic": tuple(STEP_MEASURES),
}


@dataclass(frozen=True)
class Builders:
    """Metric builders, each a method that returns an aggregate with a ``segment`` column.

    Users, events and responses are filtered by segment directly. Rows in the other tables are
    attributed to a segment through their user.
    """

    tables: Sources
    launch: Launch
    scope: Scope
    dashboards: DataFrame
    stand_ins: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def everything(self) -> dict[str, Callable[[], DataFrame]]:
        """Return all builders for a daily run, keyed by name.

        Shared dependencies are computed lazily on first use, so a source failure affects only the
        builders that depend on that source.
        """
        summary_builders = self._on_summaries()
        get_members = once(lambda: materialize(summary_builders.members()))
        builders = {
            "cohort": lambda: self.cohort(get_members()),
            "outcomes": lambda: self.outcomes(get_members()),
            "funnel": summary_builders.funnel,
            "milestones": summary_builders.milestones,
            "leads": self.leads,
            "traffic": self.traffic,
            "opens": self.opens,
            "campaigns": self.campaigns,
            "pull_notes": self.pull_notes,
        }
        if self.scope is Scope.PULLED:
            builders |= self._from_event_service()
        if unknown_builders := sorted(self.stand_ins.keys() - builders.keys()):
            raise ValueError(
                f"there are no such builders to stand in for: {', '.join(unknown_builders)}"
            )
        return {**builders, **self.stand_ins}

    def members(self) -> DataFrame:
        """Return trial members with the columns needed for the cohort tree and verdict counts."""
        facts = self.tables.several("meetings", "subscriptions")
        users = self.scope.assign(self.tables.users)
        members = trial_members(users, **facts, launch=self.launch, by=self.scope.by)
        return members.select(
            *self.scope.by, "user_id", "active", "bucket", "stuck_reason"
        )

    def tree(self) -> DataFrame:
        """Compute :meth:`cohort` and :meth:`outcomes` in one pass, without failure isolation."""
        members_with_verdicts = with_verdicts(
            self.members(), self.tables.health_profiles
        )
        outcomes = {
            name: f"bucket = 'seen' AND {condition}"
            for name, condition in OUTCOME_COUNTS.items()
        }
        return self.scope.label(
            conditional_counts(
                members_with_verdicts, COHORT_COUNTS | outcomes, self.scope.by
            )
        )

    def cohort(self, members: DataFrame) -> DataFrame:
        """Compute the ten counts of the trial cohort tree."""
        return self.scope.label(trial_cohort(members, self.scope.by))

    def outcomes(self, members: DataFrame) -> DataFrame:
        """Count consult outcomes by the doctor's verdict."""
        counts = consult_outcomes(members, self.tables.health_profiles, self.scope.by)
        return self.scope.label(counts)

    def funnel(self, facts: Sequence[str] = FACT_TABLES) -> DataFrame:
        """Compute the account funnel stages that can be derived from the given fact tables."""
        sources = self.tables.several(*facts)
        counts = account_funnel(
            self._accounts(), self.launch, by=self.scope.by, **sources
        )
        return self.scope.label(counts)

    def milestones(self) -> DataFrame:
        """Compute the five database measures per day, omitting days with no activity."""
        sources = self.tables.several("subscriptions", "meetings", "prescriptions")
        counts = milestone_counts(
            self._accounts(), self.launch, by=self.scope.by, **sources
        )
        return self.scope.label(counts)

    def leads(self) -> DataFrame:
        """Count leads per day and bucket. Undated leads have a null day."""
        classified_leads = self.scope.assign(
            classify_leads(self.tables.form_responses, self.launch)
        )
        return self.scope.label(
            bucket_counts(classified_leads, [*self.scope.by, "day"])
        )

    def traffic(self, measures: Mapping[str, Measure] = MEASURES) -> DataFrame:
        """Count form views, site visitors and onboarding steps per day."""
        events = self.tables.product_events
        group_cols = self.scope.by
        counts = daily_traffic(
            events, self.launch, measures, group_cols, assign=self.scope.assign
        )
        return self.scope.label(counts)

    def opens(self) -> DataFrame:
        """Return form opens per dashboard, as reported by the form service."""
        return form_opens(self.scope.own(self.tables.api_pulls))

    def campaigns(self) -> DataFrame:
        """Compute totals for every configured campaign."""
        catalog = catalog_per_dashboard(self.dashboards, self.tables.campaigns)
        return campaign_report(catalog, self.scope.own(self.tables.api_pulls))

    def pull_notes(self) -> DataFrame:
        """Build quality notes for services whose latest pulls failed."""
        notes = build_failed_pull_notes(self.scope.own(self.tables.api_pulls))
        return notes.join(self.dashboards, "segment", "left_semi")

    def _accounts(self) -> DataFrame:
        return self.scope.assign(filter_flow_population(self.tables.users, self.launch))

    def _on_summaries(self) -> "Builders":
        """Return a copy that uses per-user meeting and subscription summaries, computed once."""
        summaries = self.tables.replacing(
            meetings=lambda: materialize(
                summarize_meetings(self.tables.meetings, self.launch)
            ),
            subscriptions=lambda: materialize(
                summarize_trials(self.tables.subscriptions)
            ),
        )
        return replace(self, tables=summaries)

    def _from_event_service(self) -> dict[str, Callable[[], DataFrame]]:
        get_traffic = once(
            lambda: materialize(pulled_traffic(self.tables.api_pulls, self.launch))
        )
        get_feed_health = once(
            lambda: checkpoint(feeds.compute_feed_health(self.tables.api_pulls))
        )
        return {
            "traffic": lambda: feeds.get_pulled_step_totals(
                get_traffic(), get_feed_health()
            ),
            "pages": lambda: feeds.get_pulled_page_traffic(
                get_traffic(), get_feed_health()
            ),
            "feed_notes": lambda: build_failed_feed_notes(get_feed_health()),
        }


def build_in_isolation(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Run the builders concurrently and return ``(results, errors)``, each keyed by builder name.

    Spark evaluates lazily, so each result is checkpointed here. A source that fails mid-read then
    fails only its own builders rather than the downstream writes. All exceptions are caught because
    a source can be a user-supplied function.
    """

    def try_build(name: str) -> DataFrame | str:
        try:
            return checkpoint(builders[name]())
        except Exception as error:
            message = _summarize_error(error)
            logger.warning("builder %s failed: %s", name, message)
            logger.debug("where builder %s failed", name, exc_info=True)
            return message

    results = run_concurrently(
        spark, {name: partial(try_build, name) for name in builders}
    )
    errors = {
        name: result for name, result in results.items() if isinstance(result, str)
    }
    return {
        name: result for name, result in results.items() if name not in errors
    }, errors


def combine_totals(dashboards: DataFrame, **fresh: DataFrame) -> DataFrame:
    """Return one row per dashboard with a struct of totals per builder, e.g. ``funnel.trials``.

    A total is 0 for a dashboard with no data. It is null if it is missing from the ``fresh``
    results or they mark the dashboard as ``failed``, which distinguishes an unavailable source from
    an empty one. A DataFrame passed for multiple builders is scanned only once.
    """
    exprs_by_df, struct_exprs = defaultdict(list), []
    for builder, names in _TOTALS_BY_BUILDER.items():
        available_cols = fresh[builder].columns if builder in fresh else []
        for name in (*names, "failed"):
            if name in available_cols:
                exprs_by_df[fresh[builder]].append(f"{name} AS {builder}_{name}")
        is_healthy = f"{builder}_failed = 0" if "failed" in available_cols else "true"
        values = {
            name: f"{builder}_{name}" if name in available_cols else "NULL"
            for name in names
        }
        fields = (
            f"IF({is_healthy}, bigint({value}), NULL) AS {n}"
            for n, value in values.items()
        )
        struct_exprs.append(f"struct({', '.join(fields)}) AS {builder}")
    projected_dfs = [
        df.selectExpr("segment", *exprs) for df, exprs in exprs_by_df.items()
    ]
    totals = add_up(
        [dashboards.selectExpr("segment", "1 AS listed"), *projected_dfs], ["segment"]
    )
    return totals.where("listed > 0").selectExpr("segment", *struct_exprs)


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or type(error).__name__).strip().partition("\n")[0]
