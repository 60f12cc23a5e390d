"""Row factories for the source tables, with defaults so tests only specify the relevant fields.

All people, addresses and responses are synthetic. Timestamps may be passed as ISO 8601 strings.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelworks.dashboard.layout import TREND_MEASURES
from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.sources.schemas import SCHEMAS

LAUNCH = "2026-07-20 00:00"
AS_OF = "2027-01-05 06:00"
JUST_BEFORE_LAUNCH = "2026-07-19 23:59:59.999999"

_ids = count(1_000_000)


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def email_address(user_id: int) -> str:
    return f"person{user_id}@mail.example"


def user(user_id: int, **changes) -> dict:
    return {
        "id": user_id,
        "email": email_address(user_id),
        "user_type": "patient",
        "landing_source": DEFAULT_LAUNCH.flow,
        "created_at": "2026-08-01 10:00",
        "segment": "north",
    } | changes


def trial(user_id: int | None, **changes) -> dict:
    return {
        "id": next(_ids),
        "user_id": user_id,
        "active": True,
        "created_at": "2026-08-02 10:00",
        "trial_end_at": "2026-09-01 10:00",
    } | changes


def meeting(person: int | str | None, **changes) -> dict:
    """Build an attended meeting. `person` is either a user ID or an email address."""
    return {
        "id": next(_ids),
        "user_email": email_address(person) if isinstance(person, int) else person,
        "state": "scheduled",
        "created_at": "2026-08-03 10:00",
        "starts_at": "2026-08-05 10:00",
    } | changes


def prescription(user_id: int | None, issued_at="2026-08-06 10:00") -> dict:
    return {"id": next(_ids), "patient_id": user_id, "issued_at": issued_at}


def device(user_id: int | None, **changes) -> dict:
    token_fields = {"id": next(_ids), "user_id": user_id, "token": f"phone-{user_id}"}
    return token_fields | {"created_at": "2026-08-07 10:00"} | changes


def profile(user_id: int | None, status: str | None, **changes) -> dict:
    return {
        "id": next(_ids),
        "user_id": user_id,
        "qualification_status": status,
    } | changes


def event(visitor_id: int | None, name: str | None, ts, **changes) -> dict:
    return {
        "event_id": next(_ids),
        "ts": ts,
        "received_at": ts or LAUNCH,
        "visitor_id": visitor_id,
        "event_name": name,
        "landing_source": DEFAULT_LAUNCH.flow,
        "segment": "north",
    } | changes


def answer(ref: str | None, value) -> dict:
    """Build a form answer, inferring its type from the value: boolean, choice, choices or number."""
    match value:
        case bool():
            payload = {"type": "boolean", "boolean": value}
        case str():
            payload = {"type": "choice", "choice": {"label": value}}
        case list():
            payload = {"type": "choices", "choices": {"labels": value}}
        case _:
            payload = {"type": "number", "number": value}
    return {"field": {"ref": ref}} | payload


def email_answer(email: str | None) -> dict:
    return {"field": {"ref": "contact_email"}, "type": "email", "email": email}


def variable(key: str | None, value) -> dict:
    value_type = "text" if isinstance(value, str) else "number"
    return {"key": key, "type": value_type, value_type: value}


def response(*entries: dict, **changes) -> dict:
    return {
        "token": f"lead-{next(_ids)}",
        "submitted_at": "2026-08-01T09:00:00Z",
        "segment": "north",
        "answers": [entry for entry in entries if "field" in entry],
        "variables": [entry for entry in entries if "key" in entry],
    } | changes


def campaign(campaign_id: int, **changes) -> dict:
    text_fields = {
        "campaign_name": f"Campaign {campaign_id}",
        "description": "A reminder.",
    }
    return (
        {"campaign_id": campaign_id, "journey_position": campaign_id}
        | text_fields
        | changes
    )


def pull(endpoint: str, body: dict | str | None, **changes) -> dict:
    return {
        "pull_id": next(_ids),
        "endpoint": endpoint,
        "segment": "all",
        "fetched_at": "2027-01-04 05:00",
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | changes


def form_opens_pull(visits: int | None, **changes) -> dict:
    """Build a form insights pull with the given visit count, or a failed pull if it is None."""
    if visits is None:
        return (
            pull("form_insights", None, http_status=503, error_text="try later")
            | changes
        )
    return pull(
        "form_insights", {"form": {"platforms": [{"unique_visits": visits}]}}, **changes
    )


def campaign_pull(campaign_id: int | None, series, **changes) -> dict:
    body = {"metric": {"series": series}}
    return pull("campaign_metrics", body, campaign_id=campaign_id) | changes


def event_series_pull(name: str, counts: dict[str, int], **changes) -> dict:
    return (
        pull("event_series", {"data": {"values": {name: counts}}}, event_name=name)
        | changes
    )


def change(
    subscription_id: int | None, active: bool | None, changed_at, **changes
) -> dict:
    state = {
        "subscription_id": subscription_id,
        "active": active,
        "changed_at": changed_at,
    }
    return {"change_id": next(_ids)} | state | changes


def delivery(campaign_id: int | None, person: int | str | None, sent_at) -> dict:
    email = email_address(person) if isinstance(person, int) else person
    return dict(
        delivery_id=next(_ids), campaign_id=campaign_id, email=email, sent_at=sent_at
    )


def correction(block: str, name: str, value: float | None, **changes) -> dict:
    key = {"segment": "all", "block": block, "metric": name, "side": "new"}
    entry = {
        "correction_id": next(_ids),
        "metric_value": value,
        "entered_at": "2027-01-04 12:00",
    }
    return key | entry | changes


def metric(run_id: int, block: str, name: str, value: float | None, **changes) -> dict:
    return {
        "run_id": run_id,
        "segment": "all",
        "block": block,
        "metric": name,
        "side": "new",
        "metric_value": value,
        "refreshed_at": "2027-01-03 06:00",
    } | changes


def stamp(run_id: int, **changes) -> dict:
    return metric(run_id, "marker", "stamp", None, **changes)


def trend_row(trend_date, fill: int | None = 9, **changes) -> dict:
    key = {"segment": "all", "trend_date": trend_date, "side": "new"}
    return key | dict.fromkeys(TREND_MEASURES, fill) | changes


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    parsers = {pa.timestamp("us"): at, pa.date32(): day}

    def coerce_row(row: dict | tuple) -> dict:
        values = (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        return {
            name: (
                parsers.get(arrow_schema.field(name).type, str)(v)
                if isinstance(v, str)
                else v
            )
            for name, v in values.items()
        }

    return pa.Table.from_pylist([coerce_row(row) for row in rows], arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or a source table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def add_file(base_dir: str | Path, table: str, rows: Iterable[dict] | pa.Table) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    path = Path(base_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(arrow_table, path / "_arriving")
    Path(path, "_arriving").rename(path / f"part-{next(_ids)}.parquet")


def write_tables(base_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    for table in SCHEMAS.keys() | rows_by_table.keys():
        add_file(base_dir, table, rows_by_table.get(table, []))
    return str(base_dir)
