"""Entry point for running ad hoc SQL against a folder of source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelworks.launch import DEFAULT_LAUNCH, Launch
from funnelworks.sources.statements import run_sql
from funnelworks.sources.tables import Sources

SIGNUPS_BY_SOURCE_SQL = """
SELECT landing_source, user_type,
       count(*) AS accounts,
       count(held.user_id) AS subscribers,
       coalesce(sum(held.n), 0) AS subscription_rows
FROM users
LEFT JOIN (SELECT user_id, count(*) AS n FROM subscriptions GROUP BY user_id) AS held
       ON held.user_id = users.id
WHERE created_at >= CAST(:since AS timestamp_ntz) AND NOT endswith(lower(email), :domain)
GROUP BY landing_source, user_type
"""


def source_sql_query(
    spark: SparkSession,
    folder: str,
    launch: Launch = DEFAULT_LAUNCH,
    statement: str = SIGNUPS_BY_SOURCE_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL on the source tables. The default counts sign-ups and subscribers by flow and type.

    In addition to ``parameters``, the statement can reference ``:since``, ``:as_of``, ``:flow``
    and ``:domain``, which are bound from ``launch``.
    """
    launch_params = {
        "since": launch.start,
        "as_of": launch.as_of,
        "flow": launch.flow,
        "domain": launch.test_domain.lower(),
    }
    return run_sql(
        Sources(spark, folder), statement, {**launch_params, **(parameters or {})}
    )
