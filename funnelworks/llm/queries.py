"""Full-table queries for each corpus operator. Each takes a SparkSession and a table directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, lpad, map_from_arrays

from funnelworks.llm import stages
from funnelworks.llm.corpus import read_table, get_tokenizer_path
from funnelworks.llm.extraction import extract_main_text
from funnelworks.llm.language import fit_language_model, identify_languages, is_held_out
from funnelworks.llm.licenses import scan_licenses
from funnelworks.llm.quality import evaluate_quality
from funnelworks.llm.search import quantize, top_k_search
from funnelworks.llm.simhash import group_near_duplicates
from funnelworks.llm.token_store import read_tokens, write_tokens
from funnelworks.llm.warc import read_warc, resolve_revisits, write_warc
from funnelworks.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return stages.tokenize(spark, read_table(spark, folder, "documents"), folder)


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, mixture sampling rate and sampled copy count.

    The target and expected token counts are corpus-wide totals for its most likely domain.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    mixture = stages.fit_training_mixture(docs, labels)
    totals = {
        "target_tokens": mixture.target_tokens,
        "expected_tokens": mixture.expected_tokens,
    }
    return mixture.rates.drop("text_hash").withColumns(
        {
            name: map_from_arrays(
                lit(list(tokens_by_domain)).cast("array<string>"),
                lit(list(tokens_by_domain.values())).cast("array<double>"),
            )[col("domain")]
            for name, tokens_by_domain in totals.items()
        }
    )


def warc_round_trip(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Write the pages to WARC, storing duplicates as revisit records, and read the records back."""
    archive = archive or new_scratch_path(spark, "archive")
    write_warc(read_table(spark, folder, "pages"), archive)
    records = read_warc(spark, archive).where("record_type IS DISTINCT FROM 'warcinfo'")
    resolved = resolve_revisits(records.drop("payload", "file", "url", "date"))
    valid_id = expr("if(problem IS NULL, page_id, raise_error(problem)) AS page_id")
    return resolved.select(
        valid_id, "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top-k inner-product neighbors of each vector whose id is a multiple of ``every``."""
    vectors = quantize(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbors = top_k_search(
        vectors.where(col("id") % every == 0), vectors, k, skip_own_id=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, fit_language_model(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("text_hash")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", fingerprint, "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_cols = ("broken_rules", "host", "host_failure_rate", "host_rejected")
    evaluated = evaluate_quality(read_table(spark, folder, "documents"), host="source")
    return evaluated.select("doc_id", *signal_cols, "base_failed", "kept", *reason_cols)


def token_files(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write the token store and return each document's start position, token count and checksum."""
    store = store or new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_tokens(docs, store, get_tokenizer_path(BYTE_TOKENIZER), END_ID)
    return read_tokens(spark, store, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
