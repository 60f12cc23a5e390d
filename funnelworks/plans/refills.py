"""Prescription refill retention for patients who have completed the funnel."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    when,
)

from funnelworks.functions.numbers import percent
from funnelworks.functions.times import first_day_of, timestamp_lit
from funnelworks.launch import Launch
from funnelworks.operators.aggregates import add_up
from funnelworks.operators.series import active_days

REFILL_PERIOD = timedelta(days=30)


def prescription_retention(
    accounts: DataFrame,
    prescriptions: DataFrame,
    launch: Launch,
    period: timedelta = REFILL_PERIOD,
) -> DataFrame:
    """Compute the share of patients with a refill in each period, by month of first prescription.

    Period 1 starts the day after a patient's first prescription. Each period counts only ``mature``
    patients, for whom it ended before today. Prescriptions are first deduplicated by patient and
    day, which limits each window partition to one row per calendar day.
    """
    past_prescriptions = prescriptions.where(
        col("issued_at") < timestamp_lit(launch.today)
    )
    patient_window = Window.partitionBy("user_id").orderBy("day")
    period_counts = (
        active_days(
            past_prescriptions.withColumnRenamed("patient_id", "user_id"),
            "user_id",
            "issued_at",
        )
        .join(accounts, "user_id", "left_semi")
        .withColumn("first_day", F.min("day").over(patient_window))
        .withColumn(
            "period", ceil(datediff("day", "first_day") / period.days).cast("int")
        )
        .withColumn(
            "is_repeat", lag("period").over(patient_window).eqNullSafe(col("period"))
        )
        .where("NOT is_repeat")
        .groupBy("first_day", "period")
        .count()
    )

    # Period 0 (the first day) holds the cohort size, so explode it across periods as the denominator.
    elapsed_days = datediff(lit(launch.today), "first_day") - 1
    completed_periods = floor(elapsed_days / period.days).cast("int")
    end_period = when(col("period") == 0, completed_periods).otherwise(col("period"))
    cohort_counts = period_counts.select(
        first_day_of("month", "first_day").alias("first_month"),
        explode(sequence("period", end_period)).alias("period"),
        completed_periods.alias("completed"),
        expr("IF(period = 0, count, 0) AS mature"),
        expr("IF(period = 0, 0, count) AS refilled"),
    )
    mature_counts = cohort_counts.where("period BETWEEN 1 AND completed").drop(
        "completed"
    )
    totals = add_up([mature_counts], ["first_month", "period"])
    return totals.withColumn("pct", percent("refilled", "mature"))
