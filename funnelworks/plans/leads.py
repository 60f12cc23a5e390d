"""Eligibility form analysis: lead rejection reasons and downstream conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnan,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from funnelworks.functions.rules import (
    first_match,
    has_real_selection,
    holds,
    is_real_choice,
)
from funnelworks.functions.times import first_day_of, parse_iso_date_part
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up, conditional_counts
from funnelworks.operators.frames import df_from_values, union_all
from funnelworks.operators.joins import attach_flags
from funnelworks.plans.population import as_accounts, normalize_email
from funnelworks.plans.trials import filter_trial_subscriptions
from funnelworks.runtime import checkpoint
from funnelworks.sources.responses import (
    answer_field,
    extract_field_tags,
    variable_field,
    with_fields,
)

BUCKETS = ("eligible", "under18", "contra", "pregnant", "bmi_lt27", "bmi_2729", "other")

# The eligibility decision computed by the form: the string "yes" for an eligible lead.
QUALIFIED = variable_field("qualified", "text")

# Input fields for the rules. The contraindications question has used four answer types.
_FIELDS = {
    "qualified": QUALIFIED,
    "bmi": variable_field("bmi", "number"),
    "of_age": answer_field("legal_age", "boolean"),
    "expecting": answer_field("pregnancy_breastfeeding", "boolean"),
    "related": answer_field("related_condition", "boolean"),
    "has_condition": answer_field("abs_contraindications", "boolean"),
    "condition_count": answer_field("abs_contraindications", "number"),
    "condition": answer_field("abs_contraindications", "choice"),
    "conditions": answer_field("abs_contraindications", "choices"),
}

# Spanish keywords that mark a choice label as "none of these".
NONE_MARKERS = ("Ninguno", "Ninguna")

# Minimum BMI for treatment with and without a related condition, respectively.
BMI_CONDITIONAL = 27
BMI_SUFFICIENT = 30

# Attribution window: a sign-up is credited to a lead up to this many days after the lead's date.
SIGNUP_WINDOW_DAYS = 7


def filter_since_launch_or_undated(responses: DataFrame, launch: Launch) -> DataFrame:
    """Add a ``day`` column and drop pre-launch responses. Undated responses are kept."""
    # Compare the raw string first so the filter short-circuits and avoids reparsing most dates.
    is_before_launch = (col("submitted_at") < launch.start.isoformat()) & (
        col("day") < launch.start
    )
    return responses.withColumn("day", parse_iso_date_part("submitted_at")).where(
        ~holds(is_before_launch)
    )


def classify_leads(responses: DataFrame, launch: Launch) -> DataFrame:
    """Add ``day``, each rule's result and ``bucket`` to every response since the launch.

    The first matching rule determines the bucket. Redelivered responses are not deduplicated.
    """
    bmi = col("bmi")
    bmi_bands = {
        "unknown": bmi.isNull() | isnan(bmi),
        "lt27": bmi < BMI_CONDITIONAL,
        "27_29": bmi < BMI_SUFFICIENT,
    }
    rules = {
        "eligible": holds(col("qualified") == "yes"),
        "under18": holds(~col("of_age")),
        "contra": holds(
            col("has_condition")
            | (col("condition_count") != 0)
            | ((col("condition") != "") & is_real_choice("condition", NONE_MARKERS))
            | has_real_selection("conditions", NONE_MARKERS)
        ),
        "pregnant": holds("expecting"),
    }
    bucket_conditions = {
        **{name: col(name) for name in rules},
        "bmi_lt27": col("bmi_band") == "lt27",
        "bmi_2729": col("bmi_band") == "27_29",
    }
    return (
        with_fields(filter_since_launch_or_undated(responses, launch), _FIELDS)
        .withColumns({**rules, "bmi_band": first_match(bmi_bands, "30_up")})
        .withColumnRenamed("related", "related_condition")
        .withColumn("bucket", first_match(bucket_conditions, "other"))
        .drop(*_FIELDS)
    )


def bucket_counts(leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``completed`` forms and the leads in each bucket."""
    bucket_conditions = {bucket: f"bucket = '{bucket}'" for bucket in BUCKETS}
    # Count the eligible flag directly so reports that need only that count skip parsing answers.
    return conditional_counts(
        leads, {"completed": "true", **bucket_conditions, "eligible": "eligible"}, by
    )


def daily_leads(leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count completed (``ld``) and eligible (``el``) responses per day, omitting empty days."""
    counts = conditional_counts(leads, {"ld": "true", "el": "eligible"}, [*by, "day"])
    return counts.where("day IS NOT NULL")


def eligibility_report(
    leads: DataFrame, opens: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Combine the form's ``opened`` count with the completed count and the seven bucket counts."""
    return add_up([opens.select(*by, "opened"), bucket_counts(leads, by)], by)


def reason_overlap(leads: DataFrame) -> DataFrame:
    """Count ineligible leads per combination of matching rules, showing overlaps buckets hide."""
    grouped_by_reason = leads.where("NOT eligible").groupBy(
        "under18", "contra", "pregnant", "bmi_band"
    )
    return grouped_by_reason.agg(count("*").alias("leads"))


def rule_conflicts(leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the leads per week for which the form's decision conflicts with the rules.

    The chart gives the form's "yes" precedence over every rule, so it would not reveal a form bug
    that accepts a minor. A BMI from 27 to 29 requires a related condition; if that question has no
    boolean answer, neither decision counts as a conflict.
    """
    count_conditions = {
        "leads": "true",
        "eligible": "eligible",
        "eligible_under18": "eligible AND under18",
        "eligible_contra": "eligible AND contra",
        "eligible_pregnant": "eligible AND pregnant",
        "eligible_bmi_lt27": "eligible AND bmi_band = 'lt27'",
        "eligible_bmi_2729": "eligible AND bmi_band = '27_29' AND NOT related_condition",
        "refused_without_reason": "bucket = 'other' AND bmi_band = '30_up'",
        "refused_with_condition": "bucket = 'bmi_2729' AND related_condition",
    }
    weekly = leads.withColumn("week", first_day_of("week", "day"))
    return conditional_counts(weekly, count_conditions, [*by, "week"])


def field_drift(responses: DataFrame) -> DataFrame:
    """Track schema drift by counting responses and missing values per week, field and type.

    The rules are type-strict, so a question changed from boolean to choice silently stops
    matching. This appears here as a shift in ``share``. To expose dropped fields, responses that
    lack a field are also counted from its first week onward, with ``present`` set to false.
    """
    weekly = responses.withColumn(
        "week", first_day_of("week", parse_iso_date_part("submitted_at"))
    )
    group_cols = ["week", "kind", "name"]
    count_conditions = {"responses": "true", "without_value": "NOT has_value"}
    observed = checkpoint(
        conditional_counts(
            extract_field_tags(weekly, ["week"]), count_conditions, [*group_cols, "tag"]
        )
    )

    # The collected list stays small: at most one entry per calendar week.
    weekly_totals = observed.where("kind IS NULL").agg(
        collect_list(struct("week", "responses"))
    )
    observed = observed.where("kind IS NOT NULL")
    expected = (
        observed.groupBy("kind", "name")
        .agg(F.min("week").alias("first_week"))
        .withColumn("weeks", weekly_totals.scalar())
        .select("kind", "name", "first_week", inline("weeks"))
        .where("week IS NULL OR week >= first_week")
    )
    negated_observed = observed.selectExpr(*group_cols, "-responses AS responses")
    missing = add_up([expected.drop("first_week"), negated_observed], group_cols).where(
        "responses > 0"
    )
    counts = [
        observed.selectExpr(*group_cols, "true AS present", "tag", *count_conditions),
        missing.selectExpr("*", "false AS present", "responses AS without_value"),
    ]
    total_responses = F.sum("responses").over(Window.partitionBy(*group_cols))
    return union_all(counts).withColumn("share", col("responses") / total_responses)


def lead_conversion(
    leads: DataFrame, users: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count dated leads per bucket that gave an email, signed up within a week, and began a trial.

    Leads and sign-ups are aggregated by email and day before matching, so a shared address
    produces a few rows per day instead of fanning out to one row per lead-account pair.
    """
    dated_leads = with_fields(
        leads.where("day IS NOT NULL"),
        {"email": answer_field("contact_email", "email")},
    )
    normalized_email = nullif(normalize_email("email"), lit("")).alias("email")
    unique_leads = dated_leads.select(
        "token", "bucket", "day", normalized_email
    ).distinct()

    trials = filter_trial_subscriptions(subscriptions).selectExpr(
        "user_id", "true AS with_trial"
    )
    signups = attach_flags(
        as_accounts(users).where("email <> ''"), [trials], "user_id"
    ).selectExpr(
        "email", "to_date(created_at) AS day", "true AS signed_up", "with_trial"
    )

    outcomes = ("signed_up", "with_trial")
    daily_activity = (
        union_all([unique_leads, signups])
        .groupBy("email", "day", "bucket")
        .agg(
            count("token").alias("leads"),
            *(bool_or(name).alias(name) for name in outcomes),
        )
    )
    email_window = Window.partitionBy("email").orderBy(unix_date("day"))
    attribution_window = email_window.rangeBetween(0, SIGNUP_WINDOW_DAYS)
    counts = daily_activity.select(
        "bucket",
        "leads",
        expr("IF(email IS NULL, 0, leads) AS with_email"),
        *(
            when(bool_or(name).over(attribution_window), col("leads")).alias(name)
            for name in outcomes
        ),
    )
    all_buckets = df_from_values(leads.sparkSession, "bucket", BUCKETS)
    return add_up([all_buckets, counts.where("leads > 0")], ["bucket"])
