"""Patched frame-of-reference (PFOR) encoding of uint32 ids (based on Zukowski et al., 2006).

Each block stores `BLOCK_IDS` ids as deltas from the block minimum. All fields are little-endian:

    header       uint32 minimum, uint8 bit width, uint8 exception count, uint8 bytes per exception
    packed bits  the low `width` bits of every delta, as one 16-byte bit plane per bit
    exceptions   uint8 position of each delta that exceeds `width` bits, then their high bits
"""

import math

import numpy as np

from salesflow.llm.ragged import lengths_to_offsets, concat_ranges

BLOCK_IDS = 128

_PLANE_BYTES = BLOCK_IDS // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("size", "u1")]
)


def pack_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode `ids` as PFOR blocks, returning the concatenated bytes and each block's byte size.

    The last block is padded by repeating the last id.
    """
    padded = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_IDS), "edge")
    blocks = padded.reshape(-1, BLOCK_IDS)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_IDS * percentile / 100) - 1] - minimum
    )
    exception_size = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    exception_idx = np.flatnonzero(
        deltas > ((1 << width) - 1).astype(np.uint32)[:, None]
    )
    block_idx, positions = np.divmod(exception_idx, BLOCK_IDS)
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    headers = np.rec.fromarrays(
        [minimum, width, exception_counts, exception_size], _HEADER_DTYPE
    )

    block_sizes = _plane_offset(width) + exception_counts * (1 + exception_size)
    offsets = lengths_to_offsets(block_sizes)
    starts = offsets[:-1]
    data = np.zeros(offsets[-1], np.uint8)
    _view_as_records(data, _HEADER_DTYPE)[starts] = headers
    planes = _view_as_records(data, f"V{_PLANE_BYTES}")
    for bit in range(width.max(initial=0)):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        packed = np.packbits(delta_bytes & 1 << bit % 8, bitorder="little").view(
            planes.dtype
        )
        planes[starts[width > bit] + _plane_offset(bit)] = packed[width > bit]

    pos_offsets, high_offsets, widths, lengths = _exception_layout(headers, starts)
    high_bits = deltas.ravel()[exception_idx] >> widths
    data[pos_offsets] = positions
    for i in range(lengths.max(initial=0)):
        data[high_offsets[lengths > i] + i] = high_bits[lengths > i] >> 8 * i & 0xFF
    return data, block_sizes


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets `starts` and return their ids, including padding."""
    headers = _view_as_records(data, _HEADER_DTYPE)[starts]
    width = headers["width"].astype(np.int64)
    planes = _view_as_records(data, f"V{_PLANE_BYTES}")
    deltas = np.zeros(len(starts) * BLOCK_IDS, np.uint32)
    for shift in range(0, width.max(initial=0), 8):
        octets = np.zeros(len(deltas), np.uint8)
        for bit in range(shift, min(shift + 8, width.max())):
            packed = np.zeros(len(starts), planes.dtype)
            packed[width > bit] = planes[starts[width > bit] + _plane_offset(bit)]
            octets |= np.unpackbits(packed.view(np.uint8), bitorder="little") * (
                1 << bit - shift
            )
        deltas |= octets.astype(np.uint32) << shift

    pos_offsets, high_offsets, widths, lengths = _exception_layout(headers, starts)
    high_bits = np.zeros(len(pos_offsets), np.int64)
    for i in range(lengths.max(initial=0)):
        high_bits[lengths > i] |= (
            data[high_offsets[lengths > i] + i].astype(np.int64) << 8 * i
        )
    block_idx = np.repeat(np.arange(len(starts)), headers["exceptions"])
    deltas[block_idx * BLOCK_IDS + data[pos_offsets]] |= (high_bits << widths).astype(
        np.uint32
    )
    return (deltas.reshape(-1, BLOCK_IDS) + headers["minimum"][:, None]).ravel()


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's position offset and its high bits' offset, shift and byte length."""
    width, count, size = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    section_starts = starts + _plane_offset(width)
    indices = concat_ranges(np.zeros_like(count), count)
    lengths = np.repeat(size, count)
    high_offsets = np.repeat(section_starts + count, count) + indices * lengths
    return (
        np.repeat(section_starts, count) + indices,
        high_offsets,
        np.repeat(width, count),
        lengths,
    )


def _plane_offset(bit: int | np.ndarray) -> int | np.ndarray:
    return _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit


def _view_as_records(data: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Return a strided view whose element `i` is the record at byte offset `i`."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=1)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
