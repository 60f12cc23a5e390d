"""Detect license names and notices by diagonal voting, entirely in Spark SQL.

Document word n-grams are joined to template n-grams on their hash. Each match votes for a diagonal:
the offset at which the template would start in the document. Inserted or deleted words shift the
diagonal slightly, so nearby diagonals are merged. Spans with enough votes are then verified against
the template text. Only the votes are shuffled, never the full texts.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    levenshtein,
    lit,
    max_by,
    posexplode_outer,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from funnelworks.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from funnelworks.llm.license_templates import TEMPLATES, LicenseTemplate
from funnelworks.operators.frames import single_row_df

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NGRAM_SIZE = 3
# Limit the total template size because the template n-grams are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000
# Minimum fraction of a template's n-grams that must match before a span is verified.
MIN_VOTE_SHARE = 0.25

_ANY_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_license_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per template match in ``text``, including overlapping matches.

    Output columns are ``doc_id``, ``text_hash``, the ``template`` index, its ``label`` and
    ``base``, zero-based ``start`` and ``stop`` word offsets, the matched ``span`` and its
    ``similarity``. Documents are deduplicated by id and text. Null or empty texts have no spans.
    """
    word_counts = [
        len(re.findall(_ANY_CASE_WORD_PATTERN, template.text)) for template in templates
    ]
    if not word_counts or not all(word_counts) or sum(word_counts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and {MAX_TEMPLATE_WORDS} at most in all"
        )
    sizes = sorted({min(word_count, NGRAM_SIZE) for word_count in word_counts})
    templates_df = _build_template_table(docs.sparkSession, templates)
    votes = _build_document_ngrams(docs, sizes).join(
        broadcast(_build_template_ngrams(templates_df, sizes)), "gram"
    )
    return _verify_candidates(
        _merge_diagonals(_count_diagonal_votes(votes)).join(
            broadcast(templates_df), "template"
        )
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Summarize the :func:`find_license_spans` matches for each row of ``docs``.

    ``n_base`` counts base template matches, ``first_word`` and ``last_word`` are their minimum and
    maximum start offsets, and ``base_labels`` lists their labels. ``labels`` covers all templates.
    Both lists are deduplicated, sorted and comma-separated. ``score`` is the highest similarity.

    Documents without matches, including null or empty texts, get a match count and score of 0,
    empty labels and null offsets. Texts are never truncated. Duplicate rows and null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    base_start = when(col("base"), col("start"))

    def concat_distinct_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    spans = find_license_spans(docs, templates)
    match_summary = spans.groupBy(struct(*IDENTITY_COLUMNS).alias("document")).agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct_labels(when(col("base"), col("label"))).alias("base_labels"),
        concat_distinct_labels(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = regexp_count(text_or_empty(), lit(_ANY_CASE_WORD_PATTERN)).cast("long")
    word_counts = docs.select(
        struct(*identity_columns()).alias("document"), n_words.alias("n_words")
    )
    return (
        word_counts.join(match_summary, "document", "left")
        .select("document.*", "n_words", *match_summary.columns[1:])
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of tokenized templates. ``slack`` is the diagonal shift edits may cause."""
    templates_json = json.dumps(
        [template._asdict() | {"template": i} for i, template in enumerate(templates)]
    )
    schema = (
        "template INT, label STRING, text STRING, min_similarity DOUBLE, base BOOLEAN"
    )
    return (
        single_row_df(spark)
        .select(inline(from_json(lit(templates_json), f"ARRAY<STRUCT<{schema}>>")))
        .withColumn("words", extract_words(lower_ascii(col("text")), WORD_PATTERN))
        .withColumn("size", least(F.size("words"), lit(NGRAM_SIZE)))
        .withColumn("slack", expr("int(ceil(2 * (1 - min_similarity) * size(words)))"))
    )


def _hash_ngram(size: int) -> Column:
    """Hash ``size`` consecutive elements of ``words``, starting at index ``at``."""
    return xxhash64(
        lit(size), *(get("words", col("at") + offset) for offset in range(size))
    )


def _build_template_ngrams(templates_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    ngram_hash = coalesce(
        *(when(col("size") == size, _hash_ngram(size)) for size in sizes)
    )
    exploded = templates_df.withColumn(
        "at", expr("explode(sequence(0, size(words) - size))")
    )
    return exploded.withColumn("gram", ngram_hash).selectExpr(
        "gram",
        "template",
        "slack",
        "at AS template_at",
        "size(words) AS length",
        "get(words, at - 1) AS word_before",
    )


def _build_document_ngrams(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    tokenized = docs.select(
        *identity_columns(),
        extract_words(lower_ascii(text_or_empty()), WORD_PATTERN).alias("words"),
    )
    # Use an outer explode; otherwise Spark adds a filter that tokenizes every text a second time.
    exploded = tokenized.select("*", posexplode_outer("words").alias("at", "word"))
    return exploded.withColumn("gram", explode(array(*map(_hash_ngram, sizes))))


def _count_diagonal_votes(votes: DataFrame) -> DataFrame:
    """Count votes per diagonal. The first vote in a contiguous run carries the context words."""
    diagonal = col("at") - col("template_at")
    origin = greatest(diagonal - col("slack"), lit(0))
    context_words = F.slice("words", origin + 1, col("length") + 2 * col("slack"))
    starts_run = expr("word_before IS NULL OR NOT word_before <=> get(words, at - 1)")
    context = when(
        starts_run, struct(origin.alias("origin"), context_words.alias("words"))
    )
    # Use a generator to keep the full word array out of the aggregation, which may sort its input.
    vote = inline(array(struct(diagonal.alias("diagonal"), context.alias("nearby"))))
    return (
        votes.select(*IDENTITY_COLUMNS, "template", "slack", "at", vote)
        .groupBy(*IDENTITY_COLUMNS, "template", "slack", "diagonal")
        .agg(
            F.size(collect_set("at")).alias("votes"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            first("nearby", ignorenulls=True).alias("nearby"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most ``slack`` apart into a single candidate span."""
    window = Window.partitionBy(*IDENTITY_COLUMNS, "template").orderBy("diagonal")
    exceeds_slack = col("diagonal") - lag("diagonal").over(window) > col("slack")
    return (
        diagonals.withColumn("apart", exceeds_slack)
        .withColumn("candidate", count_if("apart").over(window))
        .groupBy(*IDENTITY_COLUMNS, "template", "candidate")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("nearby", struct("votes", "diagonal")).alias("nearby"),
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Filter candidates by votes and template similarity, which also rules out hash collisions."""
    origin = col("nearby.origin")
    context_words = col("nearby.words")
    start = greatest("first", origin)
    stop = least(col("last") + col("size"), origin + F.size(context_words))
    span = array_join(F.slice(context_words, start - origin + 1, stop - start), " ")
    template_text = array_join("words", " ")
    similarity = 1 - levenshtein(span, template_text) / greatest(
        length(span), length(template_text)
    )
    has_min_votes = col("votes") >= MIN_VOTE_SHARE * (F.size("words") - col("size") + 1)
    return candidates.where(
        has_min_votes & (similarity >= col("min_similarity"))
    ).select(
        *IDENTITY_COLUMNS,
        "template",
        "label",
        "base",
        start.cast("long").alias("start"),
        stop.cast("long").alias("stop"),
        span.alias("span"),
        similarity.alias("similarity"),
    )
