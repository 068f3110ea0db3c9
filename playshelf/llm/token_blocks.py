"""Patched frame-of-reference (PFOR) block encoding for unsigned 32-bit ids.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression". Each block holds 128 ids and is little-endian:

    header      the minimum id (4 bytes), the bit width (1 byte), the number of exceptions (1 byte)
    bit planes  for each bit of the width, that bit of every id's delta from the minimum (16 bytes)
    exceptions  for each delta that overflows the width, its slot (1 byte) and its high bits (4 bytes)
"""

import math

import numpy as np

from playshelf.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])
EXCEPTION_DTYPE = np.dtype([("slot", "u1"), ("high", "<u4")])


def _block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the section of each byte (0 = header, 1 = bit plane, 2 = exception) and each block's size in bytes."""
    counts = np.column_stack(
        [np.ones(len(headers), np.int64), headers["width"], headers["exceptions"]]
    )
    sizes = counts * [HEADER_DTYPE.itemsize, PLANE_BYTES, EXCEPTION_DTYPE.itemsize]
    return np.repeat(
        np.tile(np.arange(3, dtype=np.uint8), len(headers)), sizes.ravel()
    ), sizes.sum(axis=1)


def pack(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the bytes and block offsets. The last block is padded with the last id.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    padding = np.repeat(ids[-1:], -len(ids) % BLOCK_SIZE)
    blocks = (
        np.concatenate([ids, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["least"] = blocks.min(axis=1)
    deltas = blocks - headers["least"][:, None]
    widths = np.frexp(
        np.sort(deltas, axis=1)[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )[1].astype(np.uint32)
    high_bits = deltas >> widths[:, None]
    block_indices, slots = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    headers["width"], headers["exceptions"] = widths, np.bincount(
        block_indices, minlength=len(blocks)
    )
    exceptions = np.zeros(len(slots), EXCEPTION_DTYPE)
    exceptions["slot"], exceptions["high"] = slots, high_bits[block_indices, slots]

    planes = np.zeros((len(blocks), widths.max(initial=0), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, PLANE_BYTES
        )

    section, sizes = _block_layout(headers)
    data = np.empty(len(section), np.uint8)
    data[section == 0] = headers.view(np.uint8)
    data[section == 1] = planes[np.arange(planes.shape[1]) < widths[:, None]].ravel()
    data[section == 2] = exceptions.view(np.uint8)
    return data, lengths_to_offsets(sizes)


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode all ids, including padding, from the blocks that start at ``offsets`` in ``data``."""
    headers = data[
        concat_ranges(offsets[:-1], np.full(len(offsets) - 1, HEADER_DTYPE.itemsize))
    ].view(HEADER_DTYPE)
    widths = headers["width"]
    section, _ = _block_layout(headers)
    planes = np.zeros((len(headers), widths.max(initial=0), PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = data[section == 1].reshape(
        -1, PLANE_BYTES
    )

    delta_bytes = np.zeros((4, len(headers) * BLOCK_SIZE), np.uint8)
    for bit in range(planes.shape[1]):
        delta_bytes[bit // 8] |= np.unpackbits(
            planes[:, bit].ravel(), bitorder="little"
        ) * np.uint8(1 << bit % 8)
    deltas = np.column_stack(delta_bytes).view("<u4").reshape(-1, BLOCK_SIZE)

    exceptions = data[section == 2].view(EXCEPTION_DTYPE)
    block_indices = parent_indices(headers["exceptions"])
    deltas[block_indices, exceptions["slot"]] |= (
        exceptions["high"] << widths[block_indices]
    )
    return (deltas + headers["least"][:, None]).ravel()
