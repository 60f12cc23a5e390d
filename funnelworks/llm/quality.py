"""Document-level and host-level quality filtering, entirely in Spark SQL.

If a host's pages mostly fail the rules, its remaining pages are rejected too. Each host's failure
rate is first shrunk towards a beta prior fitted to all hosts, so that a small site is not rejected
because of a couple of bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
)

from funnelworks.llm.corpus import (
    IDENTITY_COLUMNS,
    NON_WHITESPACE_PATTERN,
    identity_columns,
    evaluate_once,
    text_or_empty,
    unique_column_name,
    extract_words,
)
from funnelworks.operators.joins import salted_join
from funnelworks.runtime import materialize

# Minimum and maximum prior strength, as document pseudo-counts.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. ``*_pct`` fields are integer percentages."""

    min_words: int = 50
    max_repeat_words_pct: int = 50
    max_symbols_per_word_pct: int = 10
    max_dup_lines_pct: int = 40
    max_capitals_pct: int = 40
    # Reject a host if its smoothed pass rate is below this multiple of the prior pass rate.
    min_host_pass_ratio: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Map each rule name to its violation condition on the :func:`text_signals` columns."""

        def exceeds_pct(
            numerator_col: str, max_pct: int, denominator_col: str
        ) -> Column:
            return 100 * col(numerator_col) > max_pct * col(denominator_col)

        return {
            "short": col("n_words") < self.min_words,
            "repeated_words": exceeds_pct(
                "n_repeat_words", self.max_repeat_words_pct, "n_words"
            ),
            "symbols": exceeds_pct(
                "n_symbols", self.max_symbols_per_word_pct, "n_words"
            ),
            "repeated_lines": exceeds_pct(
                "n_dup_lines", self.max_dup_lines_pct, "n_lines"
            ),
            "capitals": exceeds_pct("n_capitals", self.max_capitals_pct, "word_chars"),
        }


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if missing."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def text_signals(text: Column) -> Column:
    """Compute a struct of quality signals from the full text, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words covered by any word trigram
    that occurs more than once.
    """

    def build_signals(full_text: Column, words: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(full_text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(full_text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    def tokenize_and_count(full_text: Column) -> Column:
        non_blank_lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        )
        tokenized = struct(
            extract_words(full_text).alias("words"), non_blank_lines.alias("lines")
        )
        return evaluate_once(
            tokenized, lambda parts: build_signals(full_text, parts.words, parts.lines)
        )

    return evaluate_once(text, tokenize_and_count)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates and return its mean and strength.

    Uses the method of moments on ``n_documents`` and ``n_failed``, correcting for the sampling
    variance of small hosts. All hosts are weighted equally, regardless of size.
    """
    failure_rate = col("n_failed") / col("n_documents")
    moments = host_counts.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("n_documents"))
    )
    mean, variance, sampling_noise = (value or 0.0 for value in moments.first())
    min_strength, max_strength = PRIOR_STRENGTHS
    if not 0 < mean < 1 or sampling_noise >= 1:
        return mean, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate documents with a boolean ``failed`` column into one row per non-null ``host``.

    Returns the document and failure counts, smoothed ``host_failure_rate`` and ``host_rejected``.
    """
    host_counts = materialize(
        doc_results.where("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_documents"), count_if("failed").alias("n_failed"))
    )
    mean, strength = fit_beta_prior(host_counts)
    smoothed_rate = (col("n_failed") + mean * strength) / (
        col("n_documents") + strength
    )
    is_rejected = 1 - smoothed_rate < rules.min_host_pass_ratio * (1 - mean)
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality signals, rule violations and host status for each row of ``docs``.

    ``base_failed`` flags documents that are too short or too repetitive. ``kept`` is true if no
    rule is violated and the host is not rejected; values exactly at a threshold pass. Null text is
    treated as empty, and texts are never truncated. Documents without a host are evaluated on the
    document rules alone. Duplicate rows and rows with null ids each count, empty input returns no
    rows, and other columns are ignored. Texts are scanned once and never shuffled.
    """
    violations = rules.broken()
    violated_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    signals = inline(array(text_signals(text_or_empty())))
    doc_results = materialize(
        docs.select(*identity_columns(), _host_column(host), signals)
    ).withColumns(
        {
            "base_failed": violations["short"] | violations["repeated_words"],
            "broken_rules": array_join(violated_rules, ","),
            "failed": size(violated_rules) > 0,
        }
    )
    host_results = evaluate_hosts(doc_results, rules).drop("n_documents", "n_failed")
    joined = salted_join(doc_results, host_results, ["host"], "left").fillna(
        False, ["host_rejected"]
    )
    return joined.withColumn("kept", ~col("failed") & ~col("host_rejected")).drop(
        "failed"
    )


def filter_passing_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, leaving all columns unchanged."""
    key_col = unique_column_name(docs, "rejected")
    rejected = evaluate_quality(docs, host, rules).where("NOT kept")
    rejected_keys = materialize(
        rejected.select(struct(*IDENTITY_COLUMNS, "host").alias(key_col)).distinct()
    )
    return docs.join(
        rejected_keys,
        struct(*identity_columns(), _host_column(host)) == col(key_col),
        "left_anti",
    )


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated trigrams in O(n log n), sorting to make duplicates adjacent."""

    def build_trigram(word: Column, index: Column) -> Column:
        joined = concat_ws(" ", word, words[index + 1], words[index + 2])
        return struct(joined.alias("words"), index.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_trigram = get(sorted_trigrams, index - 1)
            next_trigram = get(sorted_trigrams, index + 1)
            return (trigram.words == prev_trigram.words) | (
                trigram.words == next_trigram.words
            )

        spans = transform(
            F.filter(sorted_trigrams, is_duplicate), lambda x: sequence(x.at, x.at + 2)
        )
        return size(array_distinct(flatten(spans)))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return evaluate_once(
        sort_array(transform(start_words, build_trigram)), count_covered_words
    )
