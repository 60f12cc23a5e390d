"""Corpus table readers, and shared column expressions for text handling and row identity."""

import os
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    translate,
    xxhash64,
)

from funnelworks.sources.files import STRICT_READ_OPTIONS

IDENTITY_COLUMNS = ("doc_id", "text_hash")

# Matches one or more characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        f"{str(base_dir).rstrip('/')}/{name}.parquet"
    )


def get_tokenizer_path(name: str) -> str:
    """Return a vocabulary's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, preserving nulls."""
    return make_valid_utf8(col(column).cast("string"))


def text_or_empty(column: str = "text") -> Column:
    """Apply :func:`sanitize_utf8` and replace nulls with the empty string."""
    return coalesce(sanitize_utf8(column), lit(""))


def identity_columns() -> list[Column]:
    """Return the expressions that compute ``IDENTITY_COLUMNS`` for a DataFrame of documents."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_utf8()).alias("text_hash"),
    ]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline an expression into a lambda and re-evaluate it for each element.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the lowercased columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_identity(
    docs: DataFrame, identities_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``IDENTITY_COLUMNS`` appear in ``identities_df``, with all columns.

    If ``once`` is set, deduplicate rows with the same id and text.
    """
    join_key = unique_column_name(docs, "identity")
    # A struct key would be cast for the join, forcing a second shuffle of the texts to deduplicate.
    keys_df = identities_df.select(concat_ws(":", *IDENTITY_COLUMNS).alias(join_key))
    matched_df = docs.withColumn(join_key, concat_ws(":", *identity_columns())).join(
        keys_df, join_key, "left_semi"
    )
    return (matched_df.dropDuplicates([join_key]) if once else matched_df).drop(
        join_key
    )
