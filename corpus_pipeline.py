"""Pipeline that transforms raw documents into a tokenized training mixture.

See :mod:`funnelworks.llm.stages` for the stages and how they handle edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.llm import stages
from funnelworks.llm.corpus import read_table
from funnelworks.runtime import materialize

STAGES = [
    ("quality_rules", stages.filter_by_quality),
    ("language_id", stages.filter_by_language),
    ("simhash_near_dedup", stages.deduplicate),
    ("mixing", stages.mix),
    ("sentence_pieces", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
