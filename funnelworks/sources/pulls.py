"""Parse stored API responses from the form, event and campaign services.

A pull is *valid* if its status is 200 and its body is a JSON object. Missing or mistyped fields
are treated as null, so a malformed response never fails a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    date_sub,
    expr,
    isnull,
    posexplode,
    reverse,
    struct,
    substring,
    to_date,
    transform_values,
    try_add,
    when,
)

from funnelworks.functions.rules import any_of, first_match
from funnelworks.functions.times import parse_strict_date
from funnelworks.operators.frames import with_pushdown_barrier
from funnelworks.sources.documents import with_parsed_json
from funnelworks.sources.schemas import FORM_RESPONSE

# Sort key for pulls. Later pulls supersede earlier ones.
PULL_ORDER = ("fetched_at", "pull_id")

# Rate limiting and transient server errors, where a retry may succeed.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_ERROR_LENGTH = 140

# Campaign metrics are daily series over a lookback window that ends on the pull date.
CAMPAIGN_DAYS = 45
CAMPAIGN_TOTALS = (
    "sent",
    "delivered",
    "opened",
    "clicked",
    "converted",
    "unsubscribed",
)
CAMPAIGN_SERIES = ("attempted", *CAMPAIGN_TOTALS)
CAMPAIGN_KEY = ("segment", "campaign_id")

BODY_SCHEMAS = {
    "form_pages": f"items array<struct<{FORM_RESPONSE}>>",
    "form_insights": "form struct<platforms: array<struct<unique_visits: bigint>>>",
    "event_series": "data struct<values: map<string, map<string, bigint>>>",
    "campaign_metrics": "metric struct<series: map<string, array<bigint>>>",
}

# The path to each endpoint's payload, and a schema that checks only the payloads' container types.
_PAYLOAD_PATHS = {
    "form_pages": "items",
    "form_insights": "form.platforms",
    "event_series": "data.values",
    "campaign_metrics": "metric.series",
}
_ENVELOPE_SCHEMA = """items array<struct<>>, form struct<platforms: array<struct<>>>,
    data struct<values: struct<>>, metric struct<series: struct<>>"""


def with_parsed_body(pulls: DataFrame, schema: str = _ENVELOPE_SCHEMA) -> DataFrame:
    """Add the parsed body as ``reply``, which is null for invalid pulls."""
    return with_parsed_json(
        pulls, "reply", expr("IF(http_status = 200, body, NULL)"), schema
    )


def parse_endpoint_pulls(pulls: DataFrame, endpoint: str) -> DataFrame:
    """Filter pulls to one endpoint and parse ``reply`` with that endpoint's schema."""
    return with_parsed_body(
        pulls.where(col("endpoint") == endpoint), BODY_SCHEMAS[endpoint]
    )


def truncate_error() -> Column:
    """Truncate a pull's error text to the length shown in logs."""
    return substring("error_text", 1, MAX_ERROR_LENGTH)


def validate_pulls(pulls: DataFrame) -> DataFrame:
    """Add each pull's ``outcome``, ``retryable`` flag and truncated ``error``."""
    status = col("http_status")
    has_data = any_of(
        col("endpoint").eqNullSafe(endpoint) & col(f"reply.{path}").isNotNull()
        for endpoint, path in _PAYLOAD_PATHS.items()
    )
    failure_conditions = {
        "no_reply": status.isNull(),
        "http_error": status != 200,
        "empty": expr("body IS NULL OR body = ''"),
        "not_json": col("reply").isNull(),
        "no_data": ~has_data,
    }
    return with_parsed_body(pulls).select(
        *pulls.columns,
        first_match(failure_conditions, "ok").alias("outcome"),
        (status.isNull() | status.isin(*RETRYABLE_STATUSES)).alias("retryable"),
        truncate_error().alias("error"),
    )


def read_form_opens(pulls: DataFrame) -> DataFrame:
    """Return each form insights pull with its unique visits as ``opened``, or null if invalid."""
    visits = _sum_array(array_compact("reply.form.platforms.unique_visits"))
    opened = when(col("reply").isNotNull(), visits).alias("opened")
    return parse_endpoint_pulls(pulls, "form_insights").select(
        "segment", *PULL_ORDER, opened
    )


def read_form_items(pulls: DataFrame) -> DataFrame:
    """Explode valid pages into one row per form response, with its pull and ``item_index``."""
    items = parse_endpoint_pulls(pulls, "form_pages").selectExpr(
        *PULL_ORDER, "posexplode(reply.items) AS (item_index, item)"
    )
    return items.where("item IS NOT NULL").select(*PULL_ORDER, "item_index", "item.*")


def read_event_series(pulls: DataFrame) -> DataFrame:
    """Return the event service's count ``n`` per pull, ``event_name`` and parseable ``day``."""
    pull_cols = ["segment", *PULL_ORDER]
    return (
        parse_endpoint_pulls(pulls, "event_series")
        .selectExpr(*pull_cols, "explode(reply.data.values) AS (event_name, counts)")
        .selectExpr(*pull_cols, "event_name", "explode(counts) AS (day, n)")
        .withColumn("day", parse_strict_date("day"))
        .dropna(subset=["day", "n"])
    )


def filter_campaign_pulls(pulls: DataFrame) -> DataFrame:
    """Filter to campaign metrics pulls with a non-null ``campaign_id``."""
    return pulls.where("endpoint = 'campaign_metrics' AND campaign_id IS NOT NULL")


def read_campaign_series(pulls: DataFrame) -> DataFrame:
    """Return the count ``n`` per pull, series and day, ``days_back`` days before the pull."""
    pull_cols = [*CAMPAIGN_KEY, *PULL_ORDER]
    return (
        _parse_campaign_series(pulls)
        .selectExpr(*pull_cols, "explode_outer(lists) AS (series, counts)")
        .selectExpr(*pull_cols, "series", "posexplode(counts) AS (days_back, n)")
        .select("pull_id", "series", "days_back", *CAMPAIGN_KEY, _entry_date(), "n")
    )


def read_campaign_days(pulls: DataFrame) -> DataFrame:
    """Return one row per campaign pull and ``day`` that has data, one column per known series."""
    pull_cols = [*CAMPAIGN_KEY, *PULL_ORDER]
    return (
        _parse_campaign_series(pulls)
        .selectExpr(
            *pull_cols,
            *(f"nvl(lists.{name}, array()) AS {name}" for name in CAMPAIGN_SERIES),
        )
        .select(
            *pull_cols,
            posexplode(arrays_zip(*CAMPAIGN_SERIES)).alias("days_back", "counts"),
        )
        .select(*pull_cols, _entry_date(), "counts.*")
        .dropna(how="all", subset=CAMPAIGN_SERIES)
    )


def read_campaign_totals(pulls: DataFrame) -> DataFrame:
    """Return each campaign pull with its six ``totals`` as a struct.

    The struct is null unless the pull has series and every summed element is an integer. A missing
    series sums to 0. If ``sent`` is 0, it falls back to ``attempted``.
    """
    sums = {name: _sum_array(col("lists")[name]) for name in CAMPAIGN_SERIES}
    sums["sent"] = when(sums["sent"] == 0, sums["attempted"]).otherwise(sums["sent"])
    totals = struct(*(sums[name].alias(name) for name in CAMPAIGN_TOTALS))
    is_invalid = any_of(
        isnull(name) for name in ("lists", *(f"sums.{n}" for n in CAMPAIGN_TOTALS))
    )
    return with_pushdown_barrier(_parse_campaign_series(pulls), "sums", totals).select(
        *CAMPAIGN_KEY, *PULL_ORDER, when(~is_invalid, col("sums")).alias("totals")
    )


def _parse_campaign_series(pulls: DataFrame) -> DataFrame:
    """Parse each campaign pull into ``lists``, a map of its series (latest day first) or null."""
    recent_series = transform_values(
        "reply.metric.series",
        lambda _, counts: F.slice(reverse(counts), 1, CAMPAIGN_DAYS),
    )
    return parse_endpoint_pulls(pulls, "campaign_metrics").select(
        *CAMPAIGN_KEY, *PULL_ORDER, recent_series.alias("lists")
    )


def _entry_date() -> Column:
    return date_sub(to_date("fetched_at"), "days_back").alias("day")


def _sum_array(counts: Column) -> Column:
    """Sum an array. Return 0 for a null array, and null on a null element or overflow."""
    return aggregate(coalesce(counts, array()), expr("0L"), try_add)
