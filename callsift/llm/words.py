"""Tokenization and hashing of text batches using flat integer arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that mixes every bit into the higher bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    String operations run once per distinct token. Token ``i`` is ``vocabulary[codes[i]]`` and
    belongs to text ``owners[i]``. ``sizes`` holds the token count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on runs of ASCII whitespace (space, and tab through carriage return)."""
        tokens = pc.ascii_split_whitespace(texts)
        token_counts = tokens.value_lengths().to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        text_indices = np.repeat(np.arange(len(texts)), token_counts)
        unfiltered = cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, token_counts
        )
        return unfiltered.respelled(encoded.dictionary)

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced, dropping tokens that map to empty strings."""
        non_empty_mask = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        text_indices = self.owners[non_empty_mask]
        token_counts = np.bincount(text_indices, minlength=len(self.sizes))
        return TokenizedTexts(
            vocabulary, self.codes[non_empty_mask], text_indices, token_counts
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at ``offsets`` (in ascending order) of every complete sliding window."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= HASH_MULTIPLIER
    return window_hashes
