"""Language identification from subword embeddings, with calibrated rejection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    lit,
    when,
)

from funnelworks.llm.classifier import (
    LETTER_PATTERN,
    TextClassifier,
    TrainingConfig,
    fit_classifier,
)
from funnelworks.llm.corpus import text_or_empty, unique_column_name
from funnelworks.llm.subwords import SubwordFeaturizer
from funnelworks.operators.frames import with_pushdown_barrier

UNDETERMINED = "und"
NUM_FOLDS = 5

LANGUAGE_TRAINING_CONFIG = TrainingConfig(
    SubwordFeaturizer(lengths=(2, 3, 4), letters_only=True),
    max_rows=6000,
    passage_chars=600,
    epochs=2,
    learning_rate=0.1,
    holds_for_excerpts=True,
)


def is_held_out() -> Column:
    """Flag documents in the holdout fold (one fifth of all ids). Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = LANGUAGE_TRAINING_CONFIG
) -> TextClassifier:
    """Train a ``lang`` classifier on a bounded sample, excluding null labels and the holdout fold."""
    labels_df = docs.where(~is_held_out()).select("doc_id", col("lang").alias("label"))
    return fit_classifier(docs, labels_df, config)


def identify_languages(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row of ``docs``.

    A prediction uses only the full ``text``, and ties go to the first language in sort order. It is
    rejected if the score does not exceed the calibrated threshold, or if too few subwords were seen
    in training, as with an unseen script. Null texts and texts without a letter are rejected as
    ``und`` with score 0, as is every text if the model has no labels. Duplicate rows and null ids
    are preserved, empty input gives empty output, and other columns are ignored. No shuffle is
    required.
    """
    texts_df = docs.select("doc_id", "text")
    predictions_df = with_pushdown_barrier(
        texts_df, "guess", model.predict(text_or_empty())
    )
    output_columns = _build_prediction_columns(col("guess"), model)
    return predictions_df.select(
        "doc_id", *(column.alias(name) for name, column in output_columns.items())
    )


def filter_identified_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, with columns unchanged."""
    prediction_col = unique_column_name(docs, "guess")
    predictions_df = with_pushdown_barrier(
        docs, prediction_col, model.predict(text_or_empty())
    )
    return predictions_df.where(
        ~_build_prediction_columns(col(prediction_col), model)["rejected"]
    ).drop(prediction_col)


def _build_prediction_columns(
    prediction: Column, model: TextClassifier
) -> dict[str, Column]:
    confidence = array_max(prediction.posteriors)
    languages = lit(list(model.labels)).cast("array<string>")
    language = get(
        languages, array_position(prediction.posteriors, confidence).cast("int") - 1
    )
    is_classifiable = text_or_empty().rlike(LETTER_PATTERN) & confidence.isNotNull()
    is_confident = (confidence > model.min_confidence) & (
        prediction.familiarity >= model.min_familiarity
    )
    return {
        "lang_pred": when(is_classifiable, language).otherwise(UNDETERMINED),
        "score": when(is_classifiable, confidence).otherwise(0.0),
        "rejected": ~(is_classifiable & is_confident),
    }
