"""Pack long integer sequences into binary values, which are far smaller than a row per integer."""

import numpy as np
import pyarrow as pa

from tailwake.llm.grams import lengths_to_offsets


def pack_fixed(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Pack the low ``width`` bytes of each value, with one binary value per ``offsets`` segment."""
    data = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
    return _to_binary_array(data.ravel(), offsets * width)


def unpack_fixed(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode the output of `pack_fixed` into a flat array, preserving order."""
    data = _concat_bytes(packed).reshape(-1, width)
    values = np.zeros((len(data), 8), np.uint8)
    values[:, :width] = data
    return values.view("<u8").ravel()


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as LEB128 varints, with one binary value per ``offsets`` segment.

    Counts below 128 take a single byte.
    """
    widths = np.ones(len(counts), np.uint8)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >= 2**bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 127
        data[positions] = counts.astype(np.uint8) | has_more * np.uint8(128)
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(data, byte_offsets[offsets])


def unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_counts` into a flat array, preserving order."""
    data = _concat_bytes(packed)
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while len(pending):
        positions[pending] -= 1
        counts[pending] = counts[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return counts


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _concat_bytes(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
