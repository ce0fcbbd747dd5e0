"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A *bit-sliced number* stores one unsigned integer per row as a stack of bitmaps. The first axis
indexes bits, least significant first, and the last indexes words of 64 rows. Intermediate axes hold
independent numbers, so each bitmap operation is vectorized over many attributes and queries.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, padded with zeros."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers using ripple-carry addition."""
    depth = max(len(left), len(right))
    left = _pad_to_depth(left, depth)
    right = _pad_to_depth(right, depth)
    total = np.zeros((depth + 1, *left.shape[1:]), np.uint64)
    carry = total[depth]
    for sum_bits, propagate, generate in zip(total, left ^ right, left & right):
        np.bitwise_xor(propagate, carry, out=sum_bits)
        carry &= propagate
        carry |= generate
    return total if carry.any() else total[:depth]


def sum_bit_sliced(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis using a pairwise tree reduction."""
    unpaired = []
    while terms.shape[1] > 1:
        half = terms.shape[1] // 2
        unpaired += [terms[:, -1]] * (terms.shape[1] % 2)
        terms = add(terms[:, :half], terms[:, half : 2 * half])
    return functools.reduce(add, unpaired, terms[:, 0])


def top_k_mask(numbers: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest ``candidates`` per number, breaking ties by row order.

    Slices are scanned from the most significant bit, selecting or eliminating rows at each step.
    Rows still undecided at the end are equal in every slice and fill the remaining positions.
    """
    selected = np.zeros_like(candidates)
    undecided = candidates
    for bitmap in numbers[::-1]:
        tentative = selected | undecided & bitmap
        exceeds_k = _popcount(tentative) > k
        selected = np.where(exceeds_k, selected, tentative)
        undecided = undecided & np.where(exceeds_k, bitmap, ~bitmap)
    tied = unpack_bitmaps(undecided)
    return unpack_bitmaps(selected) | tied & (
        tied.cumsum(axis=-1, dtype=np.int32) <= k - _popcount(selected)
    )


@dataclass(frozen=True)
class BitSlicedBlock:
    """Integer vectors sorted by id. ``slices`` stores each attribute minus ``lowest``."""

    ids: np.ndarray
    lowest: int
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order, min_value = np.argsort(ids), vectors.min()
        unsigned = (vectors[order].T - min_value).astype(np.uint64)
        depth = max(int(unsigned.max()).bit_length(), 1)
        bitmaps = [
            pack_bitmaps((unsigned >> bit & 1).astype(bool)) for bit in range(depth)
        ]
        return cls(ids[order], int(min_value), np.stack(bitmaps))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query id, row id and inner product of each query's top ``k`` non-self matches."""
        max_value = self.lowest + 2 ** len(self.slices) - 1
        max_l1_norm = np.abs(queries.astype(float)).sum(axis=1).max()
        if max_l1_norm * (abs(self.lowest) + abs(max_value)) >= 2**62:
            raise OverflowError(
                "inner products must fit into 64 bits; use a smaller scale"
            )
        totals = self._weighted_sums(queries)
        query_idx, row_idx = np.nonzero(
            top_k_mask(totals, pack_bitmaps(self.ids != query_ids[:, None]), k)
        )
        bits = totals[:, query_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
        bias = (queries * np.where(queries < 0, max_value, self.lowest)).sum(axis=1)
        scores = (bits << np.arange(len(bits))[:, None]).sum(axis=0) + bias[query_idx]
        return [query_ids[query_idx], self.ids[row_idx], scores]

    @functools.cached_property
    def _terms(self) -> np.ndarray:
        """All attributes, followed by their complements and a zero term for padding."""
        return np.concatenate(
            [self.slices, ~self.slices, self.slices[:, :1] & 0], axis=1
        )

    def _weighted_sums(self, queries: np.ndarray) -> np.ndarray:
        """Compute each query's inner products, minus a constant, by shift-and-add multiplication.

        Negative weights use the complement of their attribute, so all terms are non-negative.
        """
        n_attributes = queries.shape[1]
        term_idx = np.arange(n_attributes) + n_attributes * (queries < 0)
        magnitudes = np.abs(queries)
        total = np.zeros((1, len(queries), self.slices.shape[-1]), np.uint64)
        for bit in reversed(range(int(magnitudes.max()).bit_length())):
            total = np.concatenate([total[:1] & 0, total])
            is_set = magnitudes >> bit & 1
            selected_idx = np.sort(np.where(is_set, term_idx, 2 * n_attributes))
            selected_idx = selected_idx[:, : max(is_set.sum(axis=1).max(), 1)]
            total = add(total, sum_bit_sliced(self._terms.take(selected_idx.T, axis=1)))
        return total


def _pad_to_depth(number: np.ndarray, depth: int) -> np.ndarray:
    if len(number) == depth:
        return number
    return np.concatenate(
        [number, np.zeros((depth - len(number), *number.shape[1:]), np.uint64)]
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)
