"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids in blocks of 128.

Each block stores its ids as deltas from the block minimum, at a bit width that fits a chosen
percentile of them. The overflow bits of larger deltas go into an exception list. Layout in bytes::

    4            block minimum, little-endian
    1, 1, 1      bit width, number of exceptions, overflow bytes per exception
    16 * width   bit planes, least significant first, each holding one bit of all 128 deltas
    exceptions   positions within the block, then overflow values, little-endian

The last block is padded with its last id. Blocks are located through an index of start offsets.
"""

from __future__ import annotations

import math

import numpy as np

from codeloom.llm.arrays import lengths_to_offsets

BLOCK_IDS = 128

_PLANE_BYTES = BLOCK_IDS // 8
_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("overflow_bytes", "u1"),
    ]
)


def pack(ids: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode ``ids`` and return the payload and block start offsets, with the total size as the final offset."""
    if not len(ids):
        return b"", np.zeros(1, np.int64)
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK_IDS), "edge").reshape(
        -1, BLOCK_IDS
    )
    sorted_blocks = np.sort(blocks, axis=1)
    percentile_values = sorted_blocks[
        :, max(1, math.ceil(BLOCK_IDS * percentile / 100)) - 1
    ]
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(percentile_values - sorted_blocks[:, 0])
    headers["overflow_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"] + 7
    ) // 8
    deltas = blocks - sorted_blocks[:, :1]
    overflows = deltas >> headers["width"][:, None]
    exception_indices = np.flatnonzero(overflows > 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_IDS, minlength=len(blocks)
    )

    layout = _BlockLayout(headers)
    for bit in range(layout.planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        layout.planes[:, bit] = np.packbits(
            byte & (1 << bit % 8), bitorder="little"
        ).reshape(len(blocks), -1)
    layout.places[layout.is_exception] = exception_indices % BLOCK_IDS
    layout.overflows[layout.is_exception] = overflows.ravel()[exception_indices]
    return layout.rows[layout.is_stored].tobytes(), lengths_to_offsets(
        np.count_nonzero(layout.is_stored, axis=1)
    )


def unpack(
    payload: bytes | memoryview, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, reading only the blocks that contain them."""
    if start == end:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(payload, np.uint8)
    offsets = block_offsets[start // BLOCK_IDS : math.ceil(end / BLOCK_IDS) + 1]
    headers = (
        data[offsets[:-1, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    layout = _BlockLayout(headers)
    layout.rows[layout.is_stored] = data[offsets[0] : offsets[-1]]

    blocks = np.zeros((len(headers), BLOCK_IDS), "<u4")
    for low_bit in range(0, layout.planes.shape[1], 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit, plane in enumerate(
            layout.planes[:, low_bit : low_bit + 8].swapaxes(0, 1)
        ):
            byte |= np.unpackbits(plane, bitorder="little") * np.uint8(1 << bit)
        blocks.ravel().view(np.uint8)[low_bit // 8 :: 4] = byte
    exception_blocks, _ = np.nonzero(layout.is_exception)
    overflows = (
        layout.overflows[layout.is_exception] << headers["width"][exception_blocks]
    )
    blocks[exception_blocks, layout.places[layout.is_exception]] |= overflows
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[start % BLOCK_IDS :][: end - start]


class _BlockLayout:
    """Blocks padded to equal-length ``rows``, with a view of each section and a mask of the stored bytes."""

    def __init__(self, headers: np.ndarray):
        num_blocks = len(headers)
        has_plane = np.arange(headers["width"].max()) < headers["width"][:, None]
        self.is_exception = (
            np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
        )
        has_overflow = self.is_exception[:, :, None] & (
            np.arange(4) < headers["overflow_bytes"][:, None, None]
        )
        section_masks = [
            np.ones((num_blocks, _HEADER.itemsize), bool),
            has_plane.repeat(_PLANE_BYTES, axis=1),
            self.is_exception,
            has_overflow.reshape(num_blocks, -1),
        ]
        self.is_stored = np.hstack(section_masks)
        self.rows = np.zeros(self.is_stored.shape, np.uint8)
        section_offsets = np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
        header, planes, self.places, overflows = np.hsplit(self.rows, section_offsets)
        header[:] = headers.view(np.uint8).reshape(num_blocks, -1)
        self.planes = planes.reshape(num_blocks, -1, _PLANE_BYTES)
        self.overflows = overflows.view("<u4")


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
