"""Tests for the five-stage pipeline end to end and for the output columns of the predefined queries."""

import hashlib
from zlib import crc32

import pytest

import corpus_pipeline
from codeloom.llm import queries
from codeloom.plans.staging import stage
from tests.llm.corpus import (
    documents,
    replace_random_words,
    embeddings,
    junk,
    generate_text,
    same_rows,
)
from tests.support.tables import assert_same_rows, run_sql


def test_each_stage_consumes_previous_stage_output(spark):
    texts = [
        *(generate_text(n, 100) for n in range(60)),
        *map(junk, range(16)),
        None,
        "",
        replace_random_words(generate_text(5, 100), 0, 1),
    ]
    # The email address is synthetic.
    texts[7] += " Write to someone@example.org."
    rows = [(n, text, None, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    input_df = docs = documents(
        spark, [*rows, rows[1], (None, generate_text(99, 100), None, "a")]
    )
    outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(apply_stage(spark, docs, "unused"))
        outputs[name] = docs.collect()
    ids = {
        name: sorted((row.doc_id for row in stage_rows), key=str)
        for name, stage_rows in outputs.items()
    }
    assert ids["quality"] == sorted([*range(60), 78, 1, None], key=str)
    assert (
        ids["near_duplicates"]
        == ids["personal_data"]
        == sorted([*range(60), None], key=str)
    )
    assert [
        row.doc_id
        for row in outputs["personal_data"]
        if row.text.endswith("Write to [EMAIL].")
    ] == [7]
    word_counts = [
        sum(len(r.text.split()) for r in outputs["mixing"] if r.source == source)
        for source in ("a", "b", None)
    ]
    assert word_counts == [3814, 1526, 763]
    assert ids["bpe"] == ids["mixing"]
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split()) > 0
        for row in outputs["bpe"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(*ids):
    return b"".join(token.to_bytes(4, "little") for token in ids)


@pytest.mark.parametrize(
    "query, texts, expected",
    [
        (
            queries.personal_data_spans,
            ["1.2.3.4 a@b.c", None],
            [
                (0, 1, 1, 0, 0, sha256(b"email:8:13,ip:0:7"), "email:8:13,ip:0:7", 0),
                (1, 0, 0, 0, 0, sha256(b""), "", 0),
            ],
        ),
        (
            queries.packed_token_ids,
            ["!", None],
            [
                (0, 0, 2, crc32(pack_token_ids(0, 2))),
                (1, 2, 1, crc32(pack_token_ids(2))),
            ],
        ),
        (
            queries.bpe_round_trip,
            ["A !"],
            [(0, 2, sha256(pack_token_ids(320, 256)), sha256(b"a</w> !</w>"))],
        ),
        (
            queries.repeated_passages,
            ["x" * 50, "a" + "x" * 60 + "b"],
            [(0, 50, 0, 0, sha256(b"x" * 50)), (1, 62, 60, 1, sha256(b"ab"))],
        ),
    ],
)
def test_queries_return_checksums_of_operator_output(
    spark, tmp_path, query, texts, expected
):
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    same_rows(query(spark, str(tmp_path)).collect(), expected)


def test_every_twentieth_vector_is_a_query(spark, tmp_path):
    rows = [(0, [1.0, -0.001]), (7, [0.5, 1.0]), (-20, [0.0, 1.0])]
    embeddings(spark, rows, "float").write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 7, 1984), (0, 2, -20, -64), (-20, 1, 7, 4096), (-20, 2, 0, -64)]
    same_rows(queries.highest_inner_products(spark, str(tmp_path)).collect(), expected)


def test_highest_inner_products_match_reference_sql(spark, samples):
    sf_dir = str(samples / "sf0.1")
    assert_same_rows(
        queries.highest_inner_products(spark, sf_dir),
        run_sql(sf_dir, queries.HIGHEST_INNER_PRODUCTS_SQL),
    )
