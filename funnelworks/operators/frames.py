"""Helpers for creating and reshaping DataFrames without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import StructType


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, representing the single group of an ungrouped report."""
    return spark.range(1, numPartitions=1).select()


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return (
        single_row_df(spark)
        .limit(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


def df_from_values(spark: SparkSession, col_name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame from literal values, such as a report's fixed labels."""
    return single_row_df(spark).select(explode(lit(list(values))).alias(col_name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(
    df: DataFrame, keep_cols: Sequence[str], records: Iterable[Mapping]
) -> DataFrame:
    """Explode each row into one row per record, a map of new column names to Columns or values."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return df.select(*keep_cols, inline(array(*structs)))


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Spark pushes a predicate below a projection by inlining the expression, but cannot push it
    below a generator.
    """
    return df.withColumn(col_name, explode(array(expr)))
