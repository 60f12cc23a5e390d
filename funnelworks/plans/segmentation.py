"""Evaluate any number of ad hoc segmentation requests in a single scan of the raw events."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, when

from funnelworks.functions.rules import any_of
from funnelworks.functions.times import (
    HOUR,
    UNITS,
    in_date_range,
    interval_lit,
    period_start,
)
from funnelworks.operators.aggregates import add_up, distinct_counts
from funnelworks.operators.frames import single_row_df, explode_records, union_all
from funnelworks.operators.series import date_spine
from funnelworks.sources.documents import may_contain_string, with_parsed_json

# Column used for the distinct count of each request type.
COUNT_COLUMNS = {"general": "event_id", "unique": "visitor_id"}
FILTER_COLUMNS = ("landing_source", "segment")
PROPERTY_PREFIX = "props."


@dataclass(frozen=True)
class SegmentationRequest:
    """A request to count ``event_name`` per time ``unit``, from ``first`` to ``last`` inclusive.

    ``filters`` are string equality conditions combined with AND. Each key is ``landing_source``,
    ``segment`` or the path of a string property, such as ``props.app.version``.
    """

    event_name: str
    first: date
    last: date
    unit: str = "day"
    type: str = "general"
    filters: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.unit not in UNITS or self.type not in COUNT_COLUMNS:
            raise ValueError(
                f"the unit must be one of {UNITS} and the type of {tuple(COUNT_COLUMNS)}"
            )
        for name, value in self.filters.items():
            if not (name in FILTER_COLUMNS or name.startswith(PROPERTY_PREFIX)):
                raise ValueError(f"cannot filter on {name!r}")
            if not isinstance(value, str):
                raise ValueError(f"the filter on {name!r} needs a text")

    def may_match(self) -> Column:
        """Return a predicate that prefilters events without parsing their JSON properties."""
        predicates = (
            (
                F.col(name) == value
                if name in FILTER_COLUMNS
                else may_contain_string(F.col("props"), value)
            )
            for name, value in self.filters.items()
        )
        name_matches = F.col("event_name") == self.event_name
        return reduce(
            and_, predicates, name_matches & in_date_range("ts", self.first, self.last)
        )


def evaluate_requests(
    events: DataFrame, requests: Mapping[int, SegmentationRequest]
) -> DataFrame:
    """Return the exact count ``n`` per ``request_id`` and period overlapping its date range.

    Only events within both the period and the request's date range are counted. Names and values
    are compared literally and never interpreted as SQL.
    """
    if not requests:
        raise ValueError("there is no request to answer")
    candidates = events.where(any_of(req.may_match() for req in requests.values()))
    property_cols = {}
    for name in {name for req in requests.values() for name in req.filters} - {
        *FILTER_COLUMNS
    }:
        should_parse = any_of(
            req.may_match() for req in requests.values() if name in req.filters
        )
        candidates, property_cols[name] = _with_json_property(
            candidates, f"_props_{len(property_cols)}", name, should_parse
        )

    def build_match_record(request_id: int, request: SegmentationRequest) -> dict:
        predicates = (
            property_cols[name] == value
            for name, value in request.filters.items()
            if name in property_cols
        )
        return {
            "request_id": when(
                reduce(and_, predicates, request.may_match()), request_id
            ),
            "period_start": period_start(request.unit, "ts"),
            "measure": "n",
            "identity": F.col(COUNT_COLUMNS[request.type]),
        }

    keys = ["request_id", "period_start"]
    matches = explode_records(
        candidates, [], (build_match_record(*entry) for entry in requests.items())
    ).dropna()
    period_spine = union_all(_periods(events, *entry) for entry in requests.items())
    return add_up([period_spine, distinct_counts(matches, ["n"], keys)], keys)


def _with_json_property(
    df: DataFrame, output_col: str, name: str, condition: Column
) -> tuple[DataFrame, Column]:
    """Parse one JSON property, returning the DataFrame and its value (null unless a string)."""
    path = name.removeprefix(PROPERTY_PREFIX).split(".")
    quoted_keys = [f"`{key.replace('`', '``')}`" for key in path]
    schema = f"{' struct<'.join(quoted_keys)} string{'>' * (len(path) - 1)}"
    parsed = with_parsed_json(df, output_col, when(condition, F.col("props")), schema)
    return parsed, reduce(lambda col, key: col[key], path, F.col(output_col))


def _periods(
    events: DataFrame, request_id: int, request: SegmentationRequest
) -> DataFrame:
    days = date_spine(single_row_df(events.sparkSession), request.first, request.last)
    hours = explode(sequence(lit(0), lit(23 if request.unit == "hour" else 0)))
    ts = period_start("day", "day") + F.col("hour") * interval_lit(HOUR)
    start = period_start(request.unit, ts).alias("period_start")
    return days.withColumn("hour", hours).select(
        lit(request_id).alias("request_id"), start
    )
