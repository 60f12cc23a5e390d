"""Replay the sanity guard over the full history of API pulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, struct, when

from funnelworks.dashboard.quality import is_steep_drop
from funnelworks.functions.rules import first_match
from funnelworks.operators.folds import running_fold
from funnelworks.runtime import materialize
from funnelworks.sources.pulls import PULL_ORDER, read_form_opens


def replay_opens_guard(pulls: DataFrame) -> DataFrame:
    """Return the ``status`` of each form opens pull and the value ``published`` after it.

    The guard compares against the last published value rather than the last pull, which appears to
    require sequential processing. However, a range of consecutive pulls has only two outcomes. If
    even its peak is a steep drop, the whole range is rejected. Otherwise the peak is published and
    subsequent results no longer depend on earlier state. Each range therefore reduces to its peak
    and the value it would end up publishing in isolation, so ranges can be replayed independently.
    """
    initial_state = expr(
        "IF(opened IS NULL, NULL, struct(opened AS peak, opened AS published))"
    )
    history = materialize(read_form_opens(pulls)).withColumn("stretch", initial_state)
    rejection_rules = {
        "failed": expr("pulled IS NULL"),
        "held": expr("pulled <> published"),
    }
    return (
        running_fold(history, ["segment"], PULL_ORDER, "stretch", _merge_guard_states)
        .selectExpr("pull_id", "segment", "opened AS pulled", "stretch.published")
        .withColumn("status", first_match(rejection_rules, "accepted"))
    )


def _merge_guard_states(earlier: Column, later: Column) -> Column:
    is_rejected = is_steep_drop(later["peak"], earlier["published"])
    return struct(
        greatest(earlier["peak"], later["peak"]).alias("peak"),
        when(is_rejected, earlier["published"])
        .otherwise(later["published"])
        .alias("published"),
    )
