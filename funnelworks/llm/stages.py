"""Pipeline stages and configuration for turning raw documents into a tokenized training mixture.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last return input rows with every column unchanged, regardless of column name. Empty
input produces empty output, and texts are never truncated.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, xxhash64

from funnelworks.llm.classifier import fit_classifier
from funnelworks.llm.corpus import read_table, get_tokenizer_path
from funnelworks.llm.language import fit_language_model, filter_identified_documents
from funnelworks.llm.mixing import (
    DOMAIN_TRAINING_CONFIG,
    Mixture,
    MixtureConfig,
    apply_mixture,
    fit_mixture,
)
from funnelworks.llm.pieces import decode_pieces, encode_pieces
from funnelworks.llm.quality import filter_passing_documents
from funnelworks.llm.simhash import drop_near_duplicates

logger = logging.getLogger(__name__)

PIECE_MODEL = "piece_bpe_32k.model"

# Each domain's share of the mixture's expected tokens. Even clean documents have small nonzero
# posteriors for low_quality and toxic, so those domains need a share to absorb that probability.
TRAINING_MIXTURE_CONFIG = MixtureConfig(
    {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.13, "low_quality": 0.02, "toxic": 0.01},
    budget=0.8,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a ``source`` where most documents fail.

    Null and empty texts fail as too short, and thresholds are inclusive. Documents without a source
    are only checked against the rules. Duplicate rows and null ids get no special handling.
    """
    return filter_passing_documents(docs, host="source")


def filter_by_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents not confidently classified as one of the languages labeled in the input.

    Null texts, empty texts, texts without letters and ties between languages are dropped. A null
    ``lang``, a null id or a duplicate row does not cause rejection. If there are no language labels
    to train on, the input is returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.labels:
        logger.warning("no document is tagged with a language, so none is rejected")
        return docs
    return filter_identified_documents(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate group.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample and upsample documents to match the domain shares in ``TRAINING_MIXTURE_CONFIG``.

    Null and empty texts are dropped, and duplicate rows are sampled identically. A null id or
    ``lang`` only excludes a row from classifier training.
    """
    return apply_mixture(
        docs, fit_training_mixture(docs, read_table(spark, folder, "labels"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_pieces``, ``ids`` and ``round_trip``.

    ``round_trip`` indicates whether decoding reproduces the text. A null text has null ``ids`` and
    0 pieces, and an empty text has empty ``ids``. Duplicate rows and rows with a null ``doc_id``
    are preserved, and other columns are ignored.
    """
    model_path = get_tokenizer_path(PIECE_MODEL)
    return decode_pieces(encode_pieces(docs, model_path), model_path).select(
        "doc_id",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_pieces"),
        "ids",
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def fit_training_mixture(
    docs: DataFrame, labels: DataFrame, config: MixtureConfig = TRAINING_MIXTURE_CONFIG
) -> Mixture:
    """Fit sampling rates using a domain classifier trained on the documents in ``labels``.

    The training label is ``toxic``, ``low_quality`` or the document's language, in priority order.
    """
    domain = """CASE WHEN int(toxic) = 1 THEN 'toxic' WHEN int(quality) = 0 THEN 'low_quality'
        WHEN int(quality) = 1 THEN lang END AS label"""
    ratings = labels.select("doc_id", "quality", "toxic").distinct()
    labeled = (
        docs.select("doc_id", "lang")
        .join(ratings, "doc_id")
        .selectExpr("doc_id", domain)
    )
    return fit_mixture(
        docs, fit_classifier(docs, labeled, DOMAIN_TRAINING_CONFIG), config
    )
