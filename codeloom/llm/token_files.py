"""Write a corpus as compressed token ids sorted by ``doc_id``, and read it back.

Token ids are stored in patched frame-of-reference blocks (see :mod:`codeloom.llm.pfor`). A
*segment* holds the blocks of consecutive documents, a block offset index and a document
index. Segments are stored as rows of uncompressed Parquet files, one file per ``doc_id``
range, so that Spark's commit protocol handles executor loss on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.functions.sql import exprs
from codeloom.llm import pfor
from codeloom.llm.arrays import as_lists, as_packed_ids, cut_rows
from codeloom.llm.pieces import CachedPieceEncoder, load_tokenizer, cache_per_worker
from codeloom.llm.shared_ids import shared_ids
from codeloom.llm.texts import doc_id, text_slices, sanitized_text
from codeloom.plans.grouping import summarise

SEGMENT_IDS = 1 << 17
ROW_GROUP_BYTES = 8 << 20
# Range partitioning collects sampled keys on the driver, so tie-breakers must be bounded in size.
_TIE_BREAKERS = ("left(text, 32)", "xxhash64(text)")

_SEGMENT_SCHEMA = """file_no int, start_in_file bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, doc_starts array<bigint>, block_starts array<bigint>, blocks binary"""
# Rows are large, so Parquet must check page sizes more often than the default of every 100 rows.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, percentile: float = 90
) -> None:
    """Encode every text with the ``tokenizers`` library, append ``end_id``, and write to a new directory.

    Each block's bit width fits ``percentile`` percent of its token ids; the rest become exceptions.
    Null or empty text is encoded as just ``end_id``, and texts are never truncated. A null ``doc_id``
    sorts first. Rows with a duplicate ``doc_id`` are all written, ordered by text prefix and then by
    text hash. Empty input produces a directory that reads back as empty.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    get_encoder = cache_per_worker(
        docs.sparkSession, tokenizer_path, _build_tokenizer_cache
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in text_slices(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for start, end in cut_rows(offsets, SEGMENT_IDS):
                yield _build_segment(
                    batch["doc_id"][start:end],
                    ids,
                    offsets[start : end + 1],
                    tokens_written,
                    percentile,
                )
            tokens_written += len(ids)

    sorted_docs = _sort_by_doc_id(docs.select(doc_id(), "text"))
    segments = sorted_docs.select("doc_id", sanitized_text()).mapInArrow(
        encode_segments, _SEGMENT_SCHEMA
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    With ``packed``, the token ids are one binary value of little-endian unsigned 32-bit integers. With
    an ``id_range`` (inclusive), only the blocks of the documents in that range are decoded.
    """
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    # One row per write task, so the unpartitioned window and the broadcast stay small.
    file_offsets = summarise(segments, ["file_no"], "sum(n_tokens) AS size").selectExpr(
        "file_no", "sum(size) OVER (ORDER BY file_no) - size AS file_start"
    )
    if id_range:
        segments = segments.filter(
            (F.col("last_doc_id") >= id_range[0])
            & (F.col("first_doc_id") <= id_range[1])
        )
    documents = segments.mapInArrow(
        partial(_to_documents, id_range, packed),
        "file_no int, doc_id bigint, start bigint, n_tokens bigint, "
        f"token_ids {'binary' if packed else 'array<int>'}",
    )
    return documents.join(F.broadcast(file_offsets), "file_no").selectExpr(
        "doc_id", "file_start + start AS start", "n_tokens", "token_ids"
    )


def _sort_by_doc_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, letting duplicate ids and even identical rows span partitions."""
    if shared_ids(df) is None:
        return df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sort_keys = exprs("doc_id", *_TIE_BREAKERS)
    partitioned = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _build_tokenizer_cache(definition: str) -> CachedPieceEncoder:
    tokenizer = load_tokenizer(definition)

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(pieces, 512)
        )
        ids_type = pa.list_(pa.int32())
        return pa.concat_arrays(
            [pa.array([piece.ids for piece in batch], ids_type) for batch in encoded]
        )

    return CachedPieceEncoder(tokenizer, encode_pieces)


def _build_segment(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    tokens_written: int,
    percentile: float,
) -> pa.RecordBatch:
    blocks, block_starts = pfor.pack(token_ids[offsets[0] : offsets[-1]], percentile)
    return pa.record_batch(
        {
            "file_no": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_file": offsets[:1] + tokens_written,
            "n_tokens": offsets[-1:] - offsets[0],
            "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
            "last_doc_id": doc_ids[-1:],
            "doc_ids": as_lists(doc_ids, [0, len(doc_ids)]),
            "doc_starts": as_lists(offsets - offsets[0], [0, len(offsets)]),
            "block_starts": as_lists(block_starts, [0, len(block_starts)]),
            "blocks": [blocks],
        }
    )


def _to_documents(
    id_range: tuple[int, int] | None, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = segment["doc_ids"].values
        starts = segment["doc_starts"].values.to_numpy()
        if id_range:
            non_null_ids = doc_ids.drop_null().to_numpy()
            lo = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0])
            hi = max(
                lo,
                doc_ids.null_count
                + np.searchsorted(non_null_ids, id_range[1], "right"),
            )
            doc_ids = doc_ids[lo:hi]
            starts = starts[lo : hi + 1]
        block_starts = segment["block_starts"].values.to_numpy()
        token_ids = pfor.unpack(
            segment["blocks"].as_buffer(), block_starts, starts[0], starts[-1]
        )
        offsets = starts - starts[0]
        yield pa.record_batch(
            {
                "file_no": pa.repeat(segment["file_no"], len(doc_ids)),
                "doc_id": doc_ids,
                "start": segment["start_in_file"].as_py() + starts[:-1],
                "n_tokens": np.diff(starts),
                "token_ids": (
                    as_packed_ids(token_ids, offsets)
                    if packed
                    else as_lists(token_ids.view("<i4"), offsets)
                ),
            }
        )
