"""Registry of built-in queries by name. Each takes a SparkSession and a source table directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelworks.dashboard import queries as dashboard
from funnelworks.ingest import queries as ingest
from funnelworks.models import queries as models
from funnelworks.plans import queries as reports
from funnelworks.sources import queries as sources
from funnelworks.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (dashboard, reports, ingest, sources, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]
