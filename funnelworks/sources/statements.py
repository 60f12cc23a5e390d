"""Ad hoc SQL over the source tables."""

import uuid
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.times import timestamp_lit
from funnelworks.sources.schemas import SCHEMAS
from funnelworks.sources.tables import Sources


def run_sql(
    sources: Sources, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL statement with ``:name`` parameters against temp views of the source tables.

    The statement is passed through unchanged and Spark binds the values, preventing SQL injection.
    It runs in a cloned session, so the caller's views are visible but never replaced. Source
    tables with missing files are not registered.
    """
    values = {
        name: (
            timestamp_lit(value)
            if isinstance(value, datetime) and not value.tzinfo
            else value
        )
        for name, value in (parameters or {}).items()
    }
    return _create_session_with_views(sources).sql(statement, args=values)


def _create_session_with_views(sources: Sources) -> SparkSession:
    """Clone the session and register the source tables as temp views in the clone.

    A DataFrame can only be registered in its own session, so each is staged under a unique view
    name that the clone inherits.
    """
    spark, staging_views = sources.spark, {}
    try:
        for name in SCHEMAS:
            with suppress(FileNotFoundError):
                sources.read(name).createTempView(
                    staging_view := f"{name}_{uuid.uuid4().hex}"
                )
                staging_views[name] = staging_view
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        for name, staging_view in staging_views.items():
            session.table(staging_view).createOrReplaceTempView(name)
            session.catalog.dropTempView(staging_view)
        return session
    finally:
        for staging_view in staging_views.values():
            spark.catalog.dropTempView(staging_view)
