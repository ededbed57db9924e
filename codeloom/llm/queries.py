"""Corpus queries that run each operator with its production settings on a directory of Parquet tables.

Each query is a function of (spark, data_dir) that reads the full ``documents`` or ``embeddings`` table.
Large outputs are reduced to counts and hashes so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.llm import bpe, languages, quality
from codeloom.llm.embedding_duplicates import embedding_components
from codeloom.llm.inner_products import top_inner_products
from codeloom.llm.mentions import RULES
from codeloom.llm.mixing import plan_mix
from codeloom.llm.near_duplicates import near_duplicate_classes
from codeloom.llm.personal_data import DISCOVERED_KIND, find_personal_data
from codeloom.llm.pieces import get_tokenizer_path
from codeloom.llm.repeats import remove_repeats
from codeloom.llm.token_files import read_token_files, write_token_files
from codeloom.llm.vectors import quantise
from codeloom.plans.staging import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# Brute-force DuckDB equivalent of highest_inner_products, comparing all pairs.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH integers AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.components, c.components)::BIGINT AS score
    FROM integers q JOIN integers c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a hash of the matches, and all spans as ``kind:start:end``."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    rule_matches = f"filter(spans, s -> s.kind != '{DISCOVERED_KIND}')"
    return find_personal_data(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_spans_sql, RULES),
        f"sha2({format_spans_sql(rule_matches)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql(DISCOVERED_KIND),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, after quantising to steps of 1/64."""
    vectors = quantise(read_embeddings(spark, data_dir), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir)
    model = languages.fit_language_filter(docs.filter(f"NOT {_IS_HELD_OUT}"))
    return languages.identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document, with source weights cycling 5, 2, 1 and at most three epochs."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity threshold of 0.9."""
    return embedding_components(read_embeddings(spark, data_dir))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model without labels and return each document's score and keep flag."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring found in an earlier document."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
