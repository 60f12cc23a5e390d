"""Skew-resistant joins for data in which one key holds most of the rows.

Where possible, reports pre-aggregate facts to one row per key (:func:`attach_flags`). Joins that
must preserve every row salt their hot keys instead (:func:`salted_join`). Neither forces a
broadcast: Spark only broadcasts a side that is below its size threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, lit, pmod, sequence

from funnelworks.operators.frames import union_all
from funnelworks.operators.skew import KeyProfile, profile_keys, get_shuffle_partitions


def aggregate_flags(facts: Sequence[DataFrame], key: str) -> DataFrame:
    """Aggregate ``facts`` to one row per key, combining each boolean column with a logical OR."""
    unioned = union_all(facts)
    return unioned.groupBy(key).agg(
        *(bool_or(c).alias(c) for c in unioned.columns if c != key)
    )


def attach_flags(df: DataFrame, facts: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join :func:`aggregate_flags` to ``df``, which must be unique on ``key``.

    Missing flags default to false. All fact tables share one aggregation and one join, and
    duplicate facts never cause fan-out.
    """
    if not facts:
        return df
    flags = aggregate_flags(facts, key)
    return df.join(flags, key, "left").fillna(False, flags.columns[1:])


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, salting any hot keys.

    The rows of ``df`` should be distinct: hot keys are spread across tasks by a hash of the whole
    row, which is deterministic across task retries. Only the lookup rows for hot keys are
    replicated. Unless a ``profile`` of ``df`` is passed, this runs a job to detect the hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    profile = profile or profile_keys(df, keys)
    if not profile.hot:
        return df.join(lookup_df, list(keys), how)
    num_salts = profile.salts(get_shuffle_partitions(df))
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
