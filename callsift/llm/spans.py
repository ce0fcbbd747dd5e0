"""Vectorized operations on word spans in a UTF-8 byte array, avoiding a string allocation per word."""

from __future__ import annotations

import numpy as np
import xxhash

# Number of spans hashed per batch, sized to keep the intermediate arrays in the CPU cache.
_SPAN_BATCH_SIZE = 2**15

_LOW_32_BITS_MASK = 2**32 - 1


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words split on ASCII whitespace (bytes 9-13 and 32)."""
    is_whitespace = np.ones(len(data) + 2, bool)
    np.logical_or(data == 32, data - np.uint8(9) < 5, out=is_whitespace[1:-1])
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def find_suffix_starts(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int
) -> np.ndarray:
    """Return the offset of each span's last ``n`` code points, or the span's start if it has fewer."""
    offsets = ends
    for _ in range(n):
        offsets = np.maximum(offsets - 1, starts)
        continuation_indices = np.flatnonzero(data[offsets] >> 6 == 2)
        while len(continuation_indices):
            offsets[continuation_indices] -= 1
            continuation_indices = continuation_indices[
                data[offsets[continuation_indices]] >> 6 == 2
            ]
    return offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each span.

    Spans of 1 to 16 bytes use vectorized versions of XXH3's three short-input routines. Only empty
    and longer spans need one ``xxhash`` call each.
    """
    hashes = np.empty(len(starts), np.uint64)
    buffer = data.data
    for offset in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(offset, offset + _SPAN_BATCH_SIZE)
        batch_starts = starts[batch]
        sizes = ends[batch] - starts[batch]
        batch_hashes = hashes[batch]
        for min_size, max_size, hash_fn in (
            (1, 3, _hash_1_to_3_bytes),
            (4, 8, _hash_4_to_8_bytes),
            (9, 16, _hash_9_to_16_bytes),
        ):
            if len(
                indices := np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
            ):
                batch_hashes[indices] = hash_fn(
                    data, batch_starts[indices], sizes[indices]
                )
        indices = np.flatnonzero((sizes == 0) | (sizes > 16))
        fallback_spans = zip(
            batch_starts[indices].tolist(), ends[batch][indices].tolist()
        )
        batch_hashes[indices] = [
            xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in fallback_spans
        ]
    return hashes


def _read(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Read a little-endian unsigned integer of ``width`` bytes at each offset."""
    strided_view = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    return strided_view[offsets].astype(np.uint64, copy=False)


def _hash_1_to_3_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read(data, starts + offset, 1) for offset in (0, sizes >> 1, sizes - 1)
    )
    mixed = (
        first << 16 | middle << 24 | last | sizes.astype(np.uint64) << 8
    ) ^ 0x87275A9B
    mixed *= 0xC2B2AE3D27D4EB4F
    mixed ^= mixed >> 29
    mixed *= 0x165667B19E3779F9
    return mixed ^ mixed >> 32


def _hash_4_to_8_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    mixed = (
        _read(data, starts, 4) << 32 | _read(data, starts + sizes - 4, 4)
    ) ^ 0xC73AB174C5ECD5A2
    mixed ^= (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    mixed *= 0x9FB21C651E98DF25
    mixed ^= (mixed >> 35) + sizes.astype(np.uint64)
    mixed *= 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28


def _hash_9_to_16_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read(data, starts, 8) ^ 0x6782737BEA4239B9
    tail = _read(data, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    mixed = (
        sizes.astype(np.uint64)
        + head.byteswap()
        + tail
        + (head * tail ^ _multiply_high(head, tail))
    )
    mixed ^= mixed >> 37
    mixed *= 0x165667919E3779F9
    return mixed ^ mixed >> 32


def _multiply_high(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    a_low = a & _LOW_32_BITS_MASK
    a_high = a >> 32
    b_low = b & _LOW_32_BITS_MASK
    b_high = b >> 32
    cross = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high
        + (cross >> 32)
        + ((cross & _LOW_32_BITS_MASK) + a_low * b_high >> 32)
    )
