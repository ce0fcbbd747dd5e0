"""Lossless chunking and packing of texts to fit a model's input limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def chunk_text(text: str, limit: int) -> Iterator[str]:
    """Split ``text`` losslessly into consecutive chunks of at most ``limit`` code points.

    Chunks end at a line break where possible, otherwise at a word boundary. A run of letters is
    split only if it exceeds the limit, and then into parts too long to be mistaken for words.
    """
    start = 0
    while len(text) - start > limit:
        end = text.rfind("\n", start + limit // 2, start + limit) + 1 or start + limit
        while end > start and text[end - 1].isalpha() and text[end].isalpha():
            end -= 1
        if end == start:
            end = start + (limit + 1) // 2
        yield text[start:end]
        start = end
    yield text[start:]


def pack_texts(texts: Iterable[str], limit: int) -> Iterator[str]:
    """Greedily pack ``texts``, in order, into newline-joined inputs that fit within ``limit``."""
    buffer: list[str] = []
    buffer_size = 0
    for text in texts:
        for chunk in chunk_text(text, limit):
            if buffer and buffer_size + len(chunk) > limit:
                yield "\n".join(buffer)
                buffer, buffer_size = [], 0
            buffer.append(chunk)
            buffer_size += len(chunk) + 1
    if buffer:
        yield "\n".join(buffer)
