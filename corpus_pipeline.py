"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of (spark, docs, sf_dir) and consumes the full output of the previous stage.
All but the last preserve the input schema. Every stage accepts empty input, nulls in any column,
duplicate rows and extra columns; see the underlying operator for how each is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.llm.bpe import round_trip
from codeloom.llm.mixing import mix_sources
from codeloom.llm.near_duplicates import drop_near_duplicates
from codeloom.llm.personal_data import redact_personal_data
from codeloom.llm.pieces import get_tokenizer_path
from codeloom.llm.quality import drop_low_quality, fit_quality_model
from codeloom.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, read_documents
from codeloom.plans.staging import stage_measured


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop the rows it rejects, including null and empty texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting a document once per epoch that includes it."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``token_ids`` and the ``decoded`` text."""
    return round_trip(docs, get_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared directory and discarded once the next stage completes.
    """
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, apply_stage in STAGES:
        staged = stage_measured(apply_stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs
