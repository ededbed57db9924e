"""Test segment-tree BPE and token files against the tokenizers library."""

import json
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from codeloom.llm import bpe, pfor
from codeloom.llm.arrays import lengths_to_offsets
from codeloom.llm.merge_trees import MergeTable
from codeloom.llm.pieces import get_tokenizer_path
from codeloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, generate_text, same_rows, with_odd_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ROWS = with_odd_rows(
    [
        *(generate_text(n, 60) for n in range(20)),
        generate_text(0, 60_000),
        "a" * 20_000,
        "ab" * 300 + "=" * 999,
    ]
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aAs't ,.\n\t\r1é́ \u0085  　Σ", "<|endoftext|>", "'ll"])
    | st.characters(exclude_categories=["Cs"]),
    max_size=25,
).map("".join)
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_and_decoding_match_tokenizers_library(spark, name):
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    docs_df = documents(spark, ROWS)
    expected_ids = [(doc_id, library_ids(tokenizer, text)) for doc_id, text in ROWS]
    expected_texts = [
        tokenizer.decode(ids, skip_special_tokens=False) for _, ids in expected_ids
    ]
    encoded_df = bpe.encode_texts(docs_df, path)
    same_rows(
        encoded_df.collect(), [(doc_id, len(ids), ids) for doc_id, ids in expected_ids]
    )
    same_rows(
        bpe.decode_ids(encoded_df, path).collect(),
        [(doc_id, text) for (doc_id, _), text in zip(expected_ids, expected_texts)],
    )
    same_rows(
        bpe.round_trip(docs_df, path, packed=True).collect(),
        [
            (doc_id, len(ids), np.array(ids, "<u4").tobytes(), text)
            for (doc_id, ids), text in zip(expected_ids, expected_texts)
        ],
    )
    assert bpe.round_trip(docs_df.limit(0), path).count() == 0


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_text_splitting_and_cache_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr("codeloom.llm.pieces.MEMO_BYTES", 2000)
    definition = Path(get_tokenizer_path(name)).read_text()
    tokenizer = Tokenizer.from_str(definition)
    codec = bpe.Codec(definition)

    @fast_settings
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
    def assert_matches_library(texts):
        ids, offsets = codec.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            library_ids(tokenizer, text) for text in texts
        ]

    assert_matches_library()


def test_texts_are_not_split_when_splitting_would_change_tokens():
    definition = json.loads(Path(get_tokenizer_path(TOKENIZER_FILES[1])).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = bpe.Codec(json.dumps(definition)).encode(pa.array(["one, two.\nthree"]))
    assert ids.tolist() == library_ids(
        Tokenizer.from_str(json.dumps(definition)), "one, two.\nthree"
    )
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(definition))


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_apply_by_lowest_rank_then_leftmost_position(copies):
    table = MergeTable([(1, 2, 12), (0, 0, 10), (0, 1, 11), (10, 12, 13)])
    expected_by_word = {
        (0, 0, 0): [10, 0],
        (0, 1, 2): [0, 12],
        (0, 0, 1, 2): [13],
        (2,): [2],
        (): [],
        (2, 1): [2, 1],
    }
    input_words = [*expected_by_word] * copies
    ids, offsets = table.apply(
        np.array(sum(input_words, ())),
        lengths_to_offsets([len(word) for word in input_words]),
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *expected_by_word.values()
    ] * copies


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, 70_000, -1, 65]), (3, [127])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    same_rows(
        bpe.decode_ids(encoded_df, get_tokenizer_path(TOKENIZER_FILES[1])).collect(),
        [(1, ""), (2, "ab"), (3, "�")],
    )


@fast_settings
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(500, 520), max_size=40),
    st.integers(1, 12),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, repetitions, percentile):
    ids = np.array(values * repetitions, np.uint32)
    payload, block_offsets = pfor.pack(ids, percentile)
    assert block_offsets[-1] == len(payload)
    for start, end in ((0, len(ids)), (len(ids) // 2, len(ids) * 3 // 4)):
        assert (
            pfor.unpack(payload, block_offsets, start, end).tolist()
            == ids[start:end].tolist()
        )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    payload, block_offsets = pfor.pack(
        np.array([1000, 1001] * 63 + [1000, 1000 + 2 * 0x0203] + [7] * 5), 90
    )
    patched_block = bytes([0xE8, 3, 0, 0, 1, 1, 2, *[0xAA] * 15, 0x2A, 127, 3, 2])
    assert (payload, block_offsets.tolist()) == (
        patched_block + bytes([7, 0, 0, 0, 0, 0, 0]),
        [0, 26, 33],
    )


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr("codeloom.llm.token_files.SEGMENT_IDS", 500)
    path = get_tokenizer_path(TOKENIZER_FILES[1])
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, ROWS), output_dir, path, end_id=2)
    tokenizer = Tokenizer.from_file(path)
    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    expected_ids = [library_ids(tokenizer, text) + [2] for _, text in sorted_rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, expected_ids)
    ]
    same_rows(read_token_files(spark, output_dir).collect(), expected)
    same_rows(
        read_token_files(spark, output_dir, (5, 9)).collect(),
        [row for row in expected if row[0] in range(5, 10)],
    )
    files = sorted(Path(output_dir).glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for row in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in row
    ]
    assert len(files) > 1 and stored_doc_ids == [row[0] for row in sorted_rows]


def test_rows_with_same_doc_id_are_written_by_multiple_tasks(
    spark, tmp_path, as_if_huge
):
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [(7, "!")] * 300),
        str(output_dir),
        get_tokenizer_path(TOKENIZER_FILES[1]),
        end_id=2,
    )
    same_rows(
        read_token_files(spark, str(output_dir)).collect(),
        [(7, 2 * n, 2, [0, 2]) for n in range(300)],
    )
    assert (
        max(
            sum(pq.read_table(file)["n_tokens"].to_pylist())
            for file in output_dir.glob("*.parquet")
        )
        < 300
    )


def test_empty_input_produces_empty_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(TOKENIZER_FILES[1]),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0
