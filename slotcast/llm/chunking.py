"""Content-defined chunking: identical passages get the same boundaries regardless of their offset in a text."""

from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa

from slotcast.llm.arrays import flatten_bytes

MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 128, 16384
# Beyond the minimum chunk size, each byte is a boundary with probability 1 / BOUNDARY_DIVISOR.
BOUNDARY_DIVISOR = 1024

# Gear hash lookup table: a fixed random number for each byte value.
_GEAR = np.random.default_rng(0).integers(1 << 16, size=256, dtype=np.uint16)


def chunk_texts(texts: pa.Array) -> list[list[bytes]]:
    """Split each text into UTF-8 chunks at character boundaries, often mid-word. Empty texts produce no chunks."""
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(_gear_hashes(data) < (1 << 16) // BOUNDARY_DIVISOR)
    candidates = [
        *candidates[_is_char_boundary(data[candidates])].tolist(),
        len(data) + MIN_CHUNK_BYTES,
    ]
    buffer, chunked = data.tobytes(), []
    for start, end in pairwise(offsets.tolist()):
        chunks = []
        while start < end:
            boundary = candidates[bisect_left(candidates, start + MIN_CHUNK_BYTES)]
            if min(boundary, end) > (max_end := start + MAX_CHUNK_BYTES):
                boundary = max_end + int(
                    _is_char_boundary(data[max_end : max_end + 4]).argmax()
                )
            boundary = boundary if boundary + MIN_CHUNK_BYTES <= end else end
            chunks.append(buffer[start:boundary])
            start = boundary
        chunked.append(chunks)
    return chunked


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash h = 2h + gear[byte] (Xia et al. 2016) at each byte. Its window is 16 bytes."""
    hashes = _GEAR[data]
    for shift in [1, 2, 4, 8]:
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _is_char_boundary(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
