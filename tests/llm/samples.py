"""Small test corpora. All texts and languages are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string())
)
PAGE_SCHEMA = pa.schema(dict(page_id=pa.int64(), url=pa.string(), html=pa.string()))

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing ly wh".split(),
    "de": "sch ein ung ber ge lich keit zu ach pf tz ü ö".split(),
    "fr": "eau ou é è ment oi ier que eux elle ç ai".split(),
}

# Names that collide with the operators' output and temporary columns, including case variants.
CONFLICTING_COLUMNS = """text_hash identity _identity Guess rejected copies host kept score words ids
    fingerprint digest key label posteriors rate n_words at count page payload _salt""".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_df(spark: SparkSession, schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return documents with nulls, blank and very long texts, a reused ID and duplicate rows."""
    return [
        (900, None, None, None),
        (901, "", "en", "s"),
        (902, " \t\n ", "en", None),
        (903, generate_text(903, 30_000), "en", "s"),
        (904, generate_text(904), None, "s"),
        (904, generate_text(904), None, "s"),
        (904, generate_text(905), "en", "s"),
        (None, generate_text(906), "en", "s"),
        (None, None, None, None),
    ]
