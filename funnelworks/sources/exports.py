"""Load operational database tables from their CSV exports."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelworks.operators.aggregates import add_up
from funnelworks.operators.frames import df_from_values, union_all
from funnelworks.runtime import run_concurrently
from funnelworks.sources.files import STRICT_READ_OPTIONS, Folder
from funnelworks.sources.schemas import DATABASE_TABLES, SCHEMAS
from funnelworks.sources.stored import StoredTable

# CSV dialect of database exports: a header row, quotes escaped by doubling, and multiline quoted
# fields. An unquoted empty field is null, and a quoted one is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_export(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read ``<export_dir>/<table>.csv``, a file or directory, using the table's schema.

    A missing or zero-byte export, a header mismatch or a malformed row raises an error rather than
    producing an empty table. Multiline CSV is not splittable, so each file is read by a single
    task: export large tables as multiple files.
    """
    path = f"{export_dir}/{table}.csv"
    if not Folder(spark, path).has_data():
        raise FileNotFoundError(f"no export of {table} at {path}")
    # Spark reads quoted strings equal to nullValue as null, so use a value that matches no data.
    return (
        spark.read.schema(SCHEMAS[table])
        .options(**CSV_OPTIONS, **STRICT_READ_OPTIONS, nullValue=uuid.uuid4().hex)
        .csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
    )


def load_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    tables: Sequence[str] = DATABASE_TABLES,
) -> dict[str, DataFrame]:
    """Load the exports into typed tables and return DataFrames read from those tables.

    ``output_dir`` can then be used as a source directory.
    """
    dfs = {name: read_export(spark, export_dir, name) for name in tables}
    targets = {
        name: StoredTable(spark, f"{output_dir}/{name}.parquet") for name in tables
    }
    run_concurrently(
        spark, {name: partial(targets[name].replace, dfs[name]) for name in tables}
    )
    return {name: table.read() for name, table in targets.items()}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every table."""
    keys = ["table_name", "column_name"]
    unpivoted_dfs, column_name_dfs = [], []
    for name, df in tables.items():
        table_name_col = lit(name).alias("table_name")
        string_cols = [
            col(column).cast("string").alias(column) for column in df.columns
        ]
        unpivoted_dfs.append(
            df.unpivot([table_name_col], string_cols, "column_name", "value")
        )
        column_name_dfs.append(
            df_from_values(df.sparkSession, "column_name", df.columns).select(
                table_name_col, "*"
            )
        )
    value_counts = union_all(unpivoted_dfs).groupBy(*keys, "value").count()
    counts = value_counts.selectExpr(
        *keys,
        "count AS row_count",
        "IF(value IS NULL, count, 0) AS null_count",
        "IF(value IS NULL, 0, 1) AS distinct_count",
    )
    return add_up([counts, *column_name_dfs], keys)
