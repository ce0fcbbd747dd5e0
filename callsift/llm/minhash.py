"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from callsift.llm.batches import offsets
from callsift.llm.words import HASH_MULTIPLIER, TokenizedTexts, hash_windows

_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased. A text with fewer than ``width`` words produces a single shingle,
    and a text with no words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padding = width - 1
    starts = offsets(words.sizes + padding)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
    shingles = hash_windows(padded, range(width))
    counts = np.maximum(words.sizes - padding, words.sizes > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes all coordinates of a MinHash signature from two permutations of one universe.

    ``scatter`` is the initial permutation, which removes any structure in the sets. Coordinate
    ``k`` is then the minimum under ``ranks`` circularly shifted by ``k``, so a shingle's values for
    all coordinates are contiguous in memory. ``ranks`` ends with a copy of its first entries to
    handle wraparound.
    """

    scatter: np.ndarray
    ranks: np.ndarray

    @classmethod
    def draw(
        cls, length: int, seed: int = 0, universe: int = 2**21
    ) -> CirculantMinHash:
        rng = np.random.default_rng(seed)
        scatter, ranks = (rng.permutation(universe).astype(np.int32) for _ in range(2))
        return cls(scatter, np.concatenate([ranks, ranks[: length - 1]]))

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set. The fraction of equal coordinates estimates Jaccard similarity."""
        universe = len(self.scatter)
        shifted_ranks = sliding_window_view(self.ranks, len(self.ranks) - universe + 1)
        signatures = np.full(
            (len(shingle_sets), shifted_ranks.shape[1]), universe, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            positions = self.scatter[(shingles >> 32) * universe >> 32]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                batch_min = shifted_ranks[
                    positions[start : start + _SHINGLE_BATCH_SIZE]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per signature and band, hashed from the band's index and values."""
    banded = signatures.astype(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = keys * HASH_MULTIPLIER + banded[:, :, row]
    return keys.view(np.int64)
