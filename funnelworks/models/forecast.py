"""Top-down forecast of daily sign-ups per segment.

Most segments are too small to fit their own trend, so the total is forecast with trend and weekly
seasonality, then allocated to segments in proportion to their recent sign-ups.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from funnelworks.operators.frames import explode_records
from funnelworks.operators.series import daily_count
from funnelworks.runtime import checkpoint

HORIZON_DAYS = 14

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 56

# Days more than this many standard deviations from the fit (e.g. promotions) are downweighted.
OUTLIER_SIGMAS = 2.0
_MAD_TO_SIGMA = 1.4826

# Cap on log-scale daily growth, since steeper trends from a short history are unreliable.
MAX_DAILY_GROWTH = 0.05
_FIT_ITERATIONS = 30


def forecast_signups(
    accounts: DataFrame,
    start_date: date,
    cutoff_date: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` sign-ups per segment for the days after ``cutoff_date``.

    The forecast only uses data from ``start_date`` through ``cutoff_date``. Segments with no
    sign-ups in that period are omitted.
    """
    end_date = cutoff_date + timedelta(days=horizon)
    daily = daily_count(
        accounts.where("segment IS NOT NULL"), "created_at", "actual", ["segment"]
    )
    daily = checkpoint(daily.where(col("day").between(start_date, end_date)))
    history = daily.withColumn("age", datediff(lit(cutoff_date), "day")).where(
        "age >= 0"
    )

    # One total per calendar day, oldest first.
    totals = np.zeros(max((cutoff_date - start_date).days + 1, 1))
    for age, signups in history.groupBy("age").agg(F.sum("actual")).collect():
        totals[-1 - age] = signups
    scale_factors = forecast_series(totals, horizon) / (
        totals @ _recency_weights(len(totals)) or 1
    )

    recent_signups = F.sum(col("actual") * F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    weights = history.groupBy("segment").agg(recent_signups.alias("weight"))
    records = (
        {
            "day": cutoff_date + timedelta(days=offset),
            "forecast": col("weight") * float(factor),
        }
        for offset, factor in enumerate(scale_factors, start=1)
    )
    forecasts = explode_records(weights, ["segment"], records).join(
        daily, ["segment", "day"], "left"
    )
    return forecasts.selectExpr(
        "segment", "day", "coalesce(actual, 0) AS actual", "forecast"
    )


def forecast_series(counts: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily counts using a robust Poisson regression on time and day of week."""
    if not counts.any():
        return np.zeros(horizon)
    days = np.arange(1 - len(counts), horizon + 1)
    design = np.column_stack(
        [np.ones(len(days)), days * MAX_DAILY_GROWTH, np.eye(7)[days % 7]]
    )
    x_train = design[: len(counts)]
    x_future = design[len(counts) :]
    # A mild L2 penalty on the trend and weekly seasonality stabilizes the fit on sparse histories.
    penalty = np.diag([0.0] + [4.0] * 8)

    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts.mean())
    for _ in range(_FIT_ITERATIONS):
        expected = np.exp(x_train @ coefficients)
        abs_residuals = np.abs(counts - expected) / np.sqrt(expected + 1)
        threshold = OUTLIER_SIGMAS * max(1.0, _MAD_TO_SIGMA * np.median(abs_residuals))
        weights = (
            _recency_weights(len(counts))
            * threshold
            / np.maximum(abs_residuals, threshold)
        )
        gradient = x_train.T @ (weights * (counts - expected)) - penalty @ coefficients
        hessian = (x_train.T * (weights * expected)) @ x_train + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(x_train @ step).max())
    coefficients[1] = np.clip(coefficients[1], -1, 1)
    return np.exp(x_future @ coefficients)


def _recency_weights(num_days: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_days)[::-1] / HALF_LIFE_DAYS)
