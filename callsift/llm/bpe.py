"""Byte-level BPE using a SentencePiece model generated directly from a rank file.

Each byte maps to one character, and each token becomes a piece scored by its negative rank.
SentencePiece merges the highest-scoring pair first and breaks ties leftmost, which matches the
merge order of rank-based BPE. No training is needed, and token ids equal ranks.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from callsift.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    map_text_batches,
    broadcast_with_code,
    slices,
)

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for this vocabulary: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes map to the characters U+0100 to U+01FF, none of which SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

_MAX_CACHED_PRE_TOKENS = 600_000
_MAX_CACHED_LENGTH = 32


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a rank file's tokens in order. Defaults to :data:`RANK_FILE` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    entries = [line.split() for line in file.read_bytes().splitlines() if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(tokens) != list(range(len(entries))):
        raise ValueError(
            f"the ranks in {file} must count from 0 without gaps or repeats"
        )
    return [tokens[rank] for rank in range(len(tokens))]


def serialize_model(vocabulary: Sequence[bytes]) -> bytes:
    """Return the bytes of a SentencePiece ``.model`` file whose piece ``i`` is ``vocabulary[i]``."""
    if not {bytes([byte]) for byte in range(256)} <= set(vocabulary):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Field numbers and enum values come from sentencepiece_model.proto.
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _encode_protobuf({1: _token_to_piece(token), 2: -float(rank), 3: normal})
        for rank, token in enumerate(vocabulary)
    ]
    pieces.append(_encode_protobuf({1: "<unk>", 2: 0.0, 3: unknown}))
    trainer_spec = _encode_protobuf({3: bpe, 4: len(pieces)})
    # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normalizer_spec = _encode_protobuf({1: "identity", 3: False, 4: False, 5: False})
    serialized_pieces = b"".join(_encode_protobuf({1: piece}) for piece in pieces)
    return serialized_pieces + _encode_protobuf({2: trainer_spec, 3: normalizer_spec})


class Tokenizer:
    """Encodes and decodes Arrow arrays with a model from :func:`serialize_model`.

    Use it as a broadcast variable so that it is loaded once per worker and its pre-token cache is
    reused across all of that worker's tasks.
    """

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = model
        self._splitter = regex.compile(pattern)
        self._known: _PreTokenCache | None = None
        self._tokens: pa.Array | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._known is None:
            self._known = _PreTokenCache(
                SentencePieceProcessor(model_proto=self._model)
            )
        get_ids = self._known.__getitem__
        split = self._splitter.findall
        packed = [
            b"".join(map(get_ids, split(t, concurrent=False)))
            for t in texts.to_pylist()
        ]
        sizes = np.array([len(ids) // 4 for ids in packed])
        return to_list_array(np.frombuffer(b"".join(packed), "<i4"), sizes)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        if self._tokens is None:
            processor = SentencePieceProcessor(model_proto=self._model)
            pieces = processor.id_to_piece(list(range(processor.unk_id())))
            self._tokens = pa.array([*map(_piece_to_token, pieces), None], pa.binary())
        unk_id, decoded = len(self._tokens) - 1, []
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        for row_slice in slices(sizes, SLICE_BYTES // 4):
            flat_ids = (
                id_lists[row_slice]
                .flatten()
                .fill_null(unk_id)
                .to_numpy()
                .view(np.uint32)
            )
            token_lists = to_list_array(
                self._tokens.take(np.minimum(flat_ids, unk_id)), sizes[row_slice]
            )
            decoded.append(pc.binary_join(token_lists, b""))
        return pc.if_else(id_lists.is_valid(), pa.concat_arrays(decoded), None)


def encode(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    output_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``output_col`` with the full text's token ids, encoding each ``pattern`` match separately.

    ``model`` comes from :func:`serialize_model`. There are no special tokens. Null or empty text
    yields an empty array. All rows are returned, including duplicates, and an existing
    ``output_col`` is overwritten.
    """
    tokenizer_bc = broadcast_with_code(docs, Tokenizer(model, pattern))
    ids = map_text_batches(
        lambda texts: tokenizer_bc.value.encode(texts), text_col, "array<int>"
    )
    return docs.withColumn(output_col, ids)


def decode(
    docs: DataFrame,
    model: bytes,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add ``output_col`` with the decoded bytes, which may not be valid UTF-8 for a partial text.

    The result is null if the array is null or contains a null or out-of-vocabulary id. All rows are
    returned, and an existing ``output_col`` is overwritten.
    """
    tokenizer_bc = broadcast_with_code(docs, Tokenizer(model))
    decode_udf = F.arrow_udf(
        lambda id_lists: tokenizer_bc.value.decode(id_lists), "binary"
    )
    return docs.withColumn(
        output_col, decode_udf(F.col(ids_col).try_cast("array<int>"))
    )


class _PreTokenCache(dict):
    """Maps pre-tokens to packed ids, caching a bounded number of short pre-tokens."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self._processor = processor
        self._unknown = processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token in the vocabulary maps to one id, even if no merge sequence produces it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            if len(self) >= _MAX_CACHED_PRE_TOKENS:
                self.clear()
            self[pre_token] = packed
        return packed


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_protobuf(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
