"""Tests for reading tables, exports and form fields. All malformed files are synthetic."""

from pathlib import Path

import pytest

from funnelworks import Sources
from funnelworks.sources.exports import (
    CSV_OPTIONS,
    load_exports,
    profile_columns,
    read_export,
)
from funnelworks.sources.responses import decode_fields
from funnelworks.sources.statements import run_sql
from tests.support.comparing import JOB_ERRORS, assert_rows_equal, collect_sorted_rows
from tests.support.rows import (
    add_file,
    answer,
    make_arrow_table,
    at,
    email_answer,
    make_df,
    response,
    user,
    variable,
)


def test_decode_fields_uses_type_tag_and_keeps_last_duplicate(spark):
    lead = response(
        answer("age", True),
        answer("age", None),
        answer("goal", "Sleep"),
        answer("pills", ["b", None, "a"]),
        answer(None, 1),
        answer("mistagged", 5) | {"type": "boolean"},
        email_answer("lead@mail.example"),
        variable("bmi", "26"),
        variable("age", 40),
    )
    responses_df = make_df(
        spark, "form_responses", [lead, lead, response(answers=None, variables=None)]
    )
    assert_rows_equal(
        decode_fields(responses_df).drop("token"),
        [
            ("answer", "age", "number", None, None, None, None),
            ("answer", "goal", "choice", None, None, "Sleep", None),
            ("answer", "pills", "choices", None, None, None, ["b", None, "a"]),
            ("answer", "mistagged", "boolean", None, None, None, None),
            ("answer", "contact_email", "email", None, None, None, None),
            ("variable", "bmi", "text", None, None, "26", None),
            ("variable", "age", "number", None, 40.0, None, None),
        ],
    )


def test_read_raises_when_table_is_missing_or_has_no_data_files(spark, tmp_path):
    Path(tmp_path, "users.parquet/_temporary").mkdir(parents=True)
    Path(tmp_path, "users.parquet/_temporary/part-0.parquet").write_text("half written")
    for table in ("users", "meetings"):
        with pytest.raises(FileNotFoundError):
            Sources(spark, str(tmp_path)).read(table)


def test_source_override_accepts_path_dataframe_or_callable(spark, tables, empty):
    users_df = make_df(spark, "users", [user(1)])
    for override in (
        f"{tables(users=[user(1)])}/users.parquet",
        users_df,
        lambda: users_df,
    ):
        assert_rows_equal(
            Sources(spark, empty, users=override).users.select("id"), [(1,)]
        )
    with pytest.raises(ValueError, match="userz"):
        Sources(spark, empty, userz=users_df)


def test_verified_sources_reject_table_with_missing_column(spark, tmp_path):
    add_file(
        tmp_path,
        "users",
        make_arrow_table("users", [user(1)]).drop_columns("landing_source"),
    )
    with pytest.raises(OSError, match="users lacks the columns landing_source"):
        Sources(spark, str(tmp_path)).verified().read("users")


def test_sources_read_latest_version_of_loaded_exports(spark, tmp_path):
    for row in ("1,7,", "2,8,"):
        Path(tmp_path, "prescriptions.csv").write_text(
            f"id,patient_id,issued_at\n{row}\n"
        )
        load_exports(spark, str(tmp_path), f"{tmp_path}/store", ["prescriptions"])
    assert_rows_equal(
        Sources(spark, f"{tmp_path}/store").verified().prescriptions, [(2, 8, None)]
    )


def test_run_sql_binds_parameters_to_prevent_injection(spark, tables):
    injection = "x' OR '1' = '1"
    sources = Sources(spark, tables(users=[user(1), user(2, email=injection)]))
    statement = (
        "SELECT id AS found FROM Users WHERE email = :email AND created_at = :moment"
    )
    result_df = run_sql(
        sources, statement, {"email": injection, "moment": at("2026-08-01 10:00")}
    )
    assert (result_df.columns, collect_sorted_rows(result_df)) == (["found"], [(2,)])


def test_run_sql_supports_ctes_and_preserves_existing_temp_views(spark, tables):
    session = spark.newSession()
    session.range(7).createTempView("users")
    statement = """WITH tagged AS (SELECT id, '{"a":1}' AS tag FROM users) -- not {a} parameter
                   SELECT * FROM tagged ORDER BY id DESC;"""
    result_df = run_sql(Sources(session, tables(users=[user(1), user(2)])), statement)
    assert result_df.collect() == [(2, '{"a":1}'), (1, '{"a":1}')]
    assert session.table("users").count() == 7


@pytest.mark.parametrize(
    ("statement", "start"),
    [
        ("SELECT count(*) FROM users; -- all", "2"),
        ("SELECT count(*) FROM IDENTIFIER(:table)", "2"),
        ("DESCRIBE users", "id"),
        ("EXPLAIN SELECT * FROM users", "== Physical Plan =="),
    ],
)
def test_run_sql_passes_statements_through_unchanged(spark, tables, statement, start):
    sources = Sources(spark, tables(users=[user(1), user(2)]), meetings="/nowhere")
    assert str(run_sql(sources, statement, {"table": "users"}).first()[0]).startswith(
        start
    )


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " Pad ",
        'a "b", c',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    texts += ["#first", "ñİß📱", "null", "NULL", "\\N", "\t", "x" * 30_000]
    users = [user(n, email=text, segment=text) for n, text in enumerate(texts)]
    users += [user(-1, created_at="2026-10-04 02:30:00.000001"), {"id": 2**63 - 1}]
    original_df = make_df(spark, "users", users)
    original_df.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/exports/users.csv")
    loaded_tables = load_exports(
        spark, f"{tmp_path}/exports", f"{tmp_path}/store", ["users"]
    )
    assert loaded_tables["users"].dtypes == original_df.dtypes
    assert_rows_equal(loaded_tables["users"], collect_sorted_rows(original_df))


@pytest.mark.parametrize(
    "content",
    [
        None,
        "",
        "patient_id,id,issued_at\n1,2,\n",
        "id,patient_id,issued_at\n1,two,\n",
        "id,patient_id,issued_at\n1,2,\n3",
    ],
    ids=["missing", "no header", "other header", "mistyped", "cut off"],
)
def test_invalid_export_fails_load_without_committing(spark, tmp_path, content):
    if content is not None:
        Path(tmp_path, "prescriptions.csv").write_text(content)
    with pytest.raises(JOB_ERRORS):
        load_exports(spark, str(tmp_path), f"{tmp_path}/store", ["prescriptions"])
    assert not list(tmp_path.glob("store/*/_commits/*.json"))


def test_profiling_header_only_export_returns_zero_counts(spark, tmp_path):
    Path(tmp_path, "prescriptions.csv").write_text("id,patient_id,issued_at\n")
    profile_df = profile_columns(
        {"rx": read_export(spark, str(tmp_path), "prescriptions")}
    )
    assert_rows_equal(
        profile_df,
        [("rx", column, 0, 0, 0) for column in ("id", "patient_id", "issued_at")],
    )
