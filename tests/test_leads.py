"""Tests for lead eligibility rules using handcrafted form responses."""

from funnelworks.plans import queries
from tests.support.comparing import (
    assert_rows_equal,
    collect_by_key,
    collect_single_row,
)
from tests.support.rows import (
    email_address,
    answer,
    email_answer,
    day,
    form_opens_pull,
    response,
    trial,
    user,
    variable,
)

QUALIFIED = variable("qualified", "yes")
MINOR = answer("legal_age", False)
PREGNANT = answer("pregnancy_breastfeeding", True)


def contraindications_answer(value) -> dict:
    return answer("abs_contraindications", value)


CASES = {
    "the form's yes outranks every rule": ([QUALIFIED, MINOR, PREGNANT], "eligible"),
    "yes is case-sensitive": ([variable("qualified", "Yes")], "other"),
    "the last decision counts": ([QUALIFIED, variable("qualified", "no")], "other"),
    "a text under the number tag is no decision": (
        [QUALIFIED | {"type": "number"}],
        "other",
    ),
    "age comes before conditions": ([contraindications_answer(True), MINOR], "under18"),
    "a choice is no boolean": ([answer("legal_age", "No")], "other"),
    "a later blank undoes an answer": ([MINOR, answer("legal_age", None)], "other"),
    "conditions come before pregnancy": (
        [PREGNANT, contraindications_answer("Asma")],
        "contra",
    ),
    "a real label beside none": (
        [contraindications_answer(["Ninguno", "Asma"])],
        "contra",
    ),
    "a null label": ([contraindications_answer([None])], "contra"),
    "none in lower case": ([contraindications_answer("ninguna")], "contra"),
    "a count of conditions": ([contraindications_answer(2)], "contra"),
    "none within a label": (
        [contraindications_answer(["Ninguna de ellas", "Ninguno"])],
        "other",
    ),
    "an empty label": ([contraindications_answer("")], "other"),
    "an empty list": ([contraindications_answer([])], "other"),
    "zero conditions": ([contraindications_answer(0)], "other"),
    "pregnancy comes before weight": ([variable("bmi", 20), PREGNANT], "pregnant"),
    "just under 27": ([variable("bmi", 26.99)], "bmi_lt27"),
    "exactly 27": ([variable("bmi", 27)], "bmi_2729"),
    "exactly 30": ([variable("bmi", 30)], "other"),
    "a text is no number": ([variable("bmi", "26")], "other"),
    "not a number": ([variable("bmi", float("nan"))], "other"),
}


def test_lead_classification_applies_rules_in_order_with_strict_types(spark, tables):
    leads = [response(*entries, token=case) for case, (entries, _) in CASES.items()]
    classified_df = queries.lead_classification(spark, tables(form_responses=leads))
    expected = {case: bucket for case, (_, bucket) in CASES.items()}
    assert collect_by_key(classified_df, "token", "bucket") == expected


def test_lead_counts_keep_duplicates_and_include_undated_responses_only_in_totals(
    spark, tables
):
    duplicate = response(QUALIFIED, submitted_at="2026-07-20T00:30:00+02:00")
    undated = [
        response(submitted_at=text) for text in (None, "", "2026-02-30", "01/08/2026")
    ]
    pre_launch = response(submitted_at="2026-07-19T23:30:00-05:00")
    pulls = [
        form_opens_pull(90),
        form_opens_pull(70),
        form_opens_pull(None),
        form_opens_pull(5, segment="north"),
    ]
    data_dir = tables(
        form_responses=[duplicate, duplicate, *undated, pre_launch], api_pulls=pulls
    )
    assert_rows_equal(
        queries.eligibility_report(spark, data_dir), [(70, 6, 2, 0, 0, 0, 0, 0, 4)]
    )
    assert_rows_equal(queries.daily_leads(spark, data_dir), [(day("2026-07-20"), 2, 2)])


def test_reports_overlapping_ineligibility_reasons_and_rule_conflicts(spark, tables):
    leads = [
        response(MINOR, PREGNANT),
        response(QUALIFIED, MINOR),
        response(variable("bmi", 31)),
    ]
    data_dir = tables(form_responses=leads)
    assert_rows_equal(
        queries.ineligibility_reason_overlap(spark, data_dir),
        [(True, False, True, "unknown", 1), (False, False, False, "30_up", 1)],
    )
    conflicts = collect_single_row(queries.eligibility_rule_conflicts(spark, data_dir))
    assert (conflicts["eligible_under18"], conflicts["refused_without_reason"]) == (
        1,
        1,
    )


def test_field_drift_detects_question_type_change(spark, tables):
    next_week = {"submitted_at": "2026-08-03T08:00:00Z"}
    drifted = [response(answer("legal_age", "No"), **next_week) for _ in range(3)]
    data_dir = tables(
        form_responses=[response(MINOR), response(MINOR, **next_week), *drifted]
    )
    assert collect_by_key(
        queries.form_field_drift(spark, data_dir), "week", "tag", "share"
    ) == {
        (day("2026-07-27"), "boolean"): 1.0,
        (day("2026-08-03"), "boolean"): 0.25,
        (day("2026-08-03"), "choice"): 0.75,
    }


def test_bmi_27_to_29_conflicts_require_boolean_related_condition(spark, tables):
    leads = [
        response(
            variable("bmi", 28),
            answer("related_condition", related_condition),
            *decision
        )
        for related_condition, count in [(False, 1), (True, 2), (None, 4), ("Sí", 8)]
        for decision in [[QUALIFIED], []] * count
    ]
    conflicts = collect_single_row(
        queries.eligibility_rule_conflicts(spark, tables(form_responses=leads))
    )
    assert (conflicts["eligible_bmi_2729"], conflicts["refused_with_condition"]) == (
        1,
        2,
    )


def test_field_drift_counts_populated_emails_and_detects_dropped_question(
    spark, tables
):
    leads = [
        response(email_answer("a@mail.example")),
        response(email_answer(None)),
        response(),
    ]
    leads += [
        leads[0],
        *(response(submitted_at=day) for day in ("2026-07-22", "2026-08-03")),
    ]
    drift_df = queries.form_field_drift(spark, tables(form_responses=leads)).drop(
        "kind", "name"
    )
    assert_rows_equal(
        drift_df,
        [
            (day("2026-07-27"), True, "email", 2, 1, 2 / 3),
            (day("2026-07-27"), False, None, 1, 1, 1 / 3),
            (day("2026-08-03"), False, None, 1, 1, 1.0),
        ],
    )


def test_lead_conversion_counts_signups_on_submission_day_or_next_seven_days(
    spark, tables
):
    signup_times = [
        "2026-07-31 23:59",
        "2026-08-01 00:00",
        "2026-08-08 23:59",
        "2026-08-09 00:00",
    ]
    users = [user(n, created_at=ts) for n, ts in enumerate(signup_times)]
    data_dir = tables(
        users=[*users, user(9, email=email_address(2))],
        subscriptions=[trial(0), trial(2), trial(9)],
        form_responses=[
            *(
                response(QUALIFIED, email_answer(email_address(n).upper()))
                for n in range(4)
            ),
            response(QUALIFIED, email_answer("")),
            response(QUALIFIED, email_answer(email_address(1)), submitted_at=None),
        ],
    )
    conversion_df = queries.lead_conversion(spark, data_dir)
    assert conversion_df.count() == 7
    assert_rows_equal(conversion_df.where("leads > 0"), [("eligible", 5, 4, 2, 1)])
