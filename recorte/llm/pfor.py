"""Patched frame-of-reference (PFOR) codec for unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

A block stores 128 values as deltas from the block minimum. The deltas are bit-packed at the width needed for a given
percentile of them, and the high bits of outliers that exceed this width are stored in an exception list:

    minimum     4 bytes, little-endian
    width       1 byte
    exceptions  1 byte, the number of exceptions
    patch size  1 byte, the number of bytes used for each exception's high bits
    planes      one 16-byte bit plane per bit of the width, holding that bit of all 128 deltas
    patches     for each exception, its position in the block (1 byte) and its high bits (little-endian)
"""

import math

import numpy as np

from recorte.llm.batches import ranges

BLOCK_VALUES = 128
PLANE_BYTES = BLOCK_VALUES // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_size", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _used_byte_masks(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the header, plane and patch bytes to store, since blocks are built as equal-length rows."""
    plane_sizes = headers["width"].astype(np.int16) * PLANE_BYTES
    patch_sizes = headers["exceptions"].astype(np.int16) * (1 + headers["patch_size"])
    header_sizes = np.full(len(headers), HEADER_DTYPE.itemsize, np.int16)
    return tuple(
        np.arange(sizes.max(), dtype=np.int16) < sizes[:, None]
        for sizes in (header_sizes, plane_sizes, patch_sizes)
    )


def _used_patch_mask(headers: np.ndarray, block_idx: np.ndarray) -> np.ndarray:
    return np.arange(5) <= headers["patch_size"][block_idx, None]


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values`, returning the bytes and each block's size. The last block is padded with the last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    deltas = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    sorted_values = np.sort(deltas)
    deltas -= sorted_values[:, :1]
    widths = _bit_lengths(
        sorted_values[:, max(math.ceil(BLOCK_VALUES * percentile / 100) - 1, 0)]
        - sorted_values[:, 0]
    )
    block_idx, positions = np.nonzero(
        deltas > (np.exp2(widths) - 1).astype(np.uint32)[:, None]
    )

    headers = np.empty(len(deltas), HEADER_DTYPE)
    headers["minimum"], headers["width"] = sorted_values[:, 0], widths
    headers["exceptions"] = np.bincount(block_idx, minlength=len(headers))
    headers["patch_size"] = (
        _bit_lengths(sorted_values[:, -1] - sorted_values[:, 0]) - widths + 7
    ) // 8
    masks = _used_byte_masks(headers)

    planes = np.empty((len(headers), widths.max(), PLANE_BYTES), np.uint8)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            byte_lane = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(
            byte_lane & (1 << bit % 8), bitorder="little"
        ).reshape(-1, PLANE_BYTES)

    high_bits = (deltas[block_idx, positions] >> widths[block_idx]).astype("<u4")
    exceptions = np.column_stack(
        [positions.astype(np.uint8), high_bits.view(np.uint8).reshape(-1, 4)]
    )
    patches = np.zeros(masks[2].shape, np.uint8)
    patches[masks[2]] = exceptions[_used_patch_mask(headers, block_idx)]

    is_stored = np.hstack(masks)
    rows = np.hstack(
        [
            headers.view(np.uint8).reshape(masks[0].shape),
            planes.reshape(masks[1].shape),
            patches,
        ]
    )
    return rows[is_stored], np.count_nonzero(is_stored, axis=1)


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up `data`, at byte offsets `starts`. The result includes any padding."""
    if not len(starts):
        return np.empty(0, np.uint32)
    headers = data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)].view(
        HEADER_DTYPE
    )[:, 0]
    widths = headers["width"].astype(np.int64)
    counts = headers["exceptions"].astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, PLANE_BYTES)), PLANE_BYTES
    )

    values = np.zeros(len(headers) * BLOCK_VALUES, np.uint32)
    for low_bit in range(0, widths.max(), 8):
        byte_lane = np.zeros(len(values), np.uint8)
        for bit in range(low_bit, min(low_bit + 8, widths.max())):
            # For bits beyond a block's width, read the zero padding appended to the data.
            plane = windows[
                np.where(
                    bit < widths,
                    starts + HEADER_DTYPE.itemsize + bit * PLANE_BYTES,
                    len(data),
                )
            ]
            byte_lane |= np.unpackbits(plane, bitorder="little") * np.uint8(
                1 << bit - low_bit
            )
        values |= byte_lane.astype(np.uint32) << np.uint32(low_bit)
    values = values.reshape(-1, BLOCK_VALUES)

    block_idx = np.repeat(np.arange(len(headers)), counts)
    exceptions = np.zeros((len(block_idx), 5), np.uint8)
    patch_idx = ranges(
        starts + HEADER_DTYPE.itemsize + widths * PLANE_BYTES,
        counts * (1 + headers["patch_size"]),
    )
    exceptions[_used_patch_mask(headers, block_idx)] = data[patch_idx]
    values[block_idx, exceptions[:, 0]] |= (
        exceptions[:, 1:].copy().view("<u4")[:, 0] << headers["width"][block_idx]
    )
    values += headers["minimum"][:, None]
    return values.ravel()
