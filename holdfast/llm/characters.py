"""Represent texts as NumPy arrays of code points for vectorised operations on words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_SEPARATOR = ord(" ")
CHUNK_CHARS = 100_000


def chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield consecutive chunks of texts, sized for the CPU cache. A text is never split across chunks.

    Nulls become empty strings, and invalid UTF-8 bytes become the Unicode replacement character.
    """
    chunk, num_chars = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append((value.as_py() or b"").decode(errors="replace"))
        num_chars += len(chunk[-1]) + 1
        if num_chars >= CHUNK_CHARS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class TokenizedTexts:
    """Concatenated, lowercased texts with every non-word character replaced by ``WORD_SEPARATOR``.

    Word ``w`` is ``codes[starts[w]:ends[w]]``. Text ``t`` starts at ``offsets[t]`` and contains the words from
    ``first_word[t]`` (inclusive) to ``first_word[t + 1]`` (exclusive).
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], categories: str) -> TokenizedTexts:
        """Tokenize ``texts`` into sequences of characters in the major Unicode ``categories``, such as ``"LN"``."""
        raw_codes = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        code_counts = np.bincount(raw_codes)
        lowercase_lookup = np.full(len(code_counts), WORD_SEPARATOR, np.uint32)
        for code in np.flatnonzero(code_counts).tolist():
            if unicodedata.category(chr(code))[0] in categories:
                lowercase_lookup[code] = ord(chr(code).lower()[0])
        codes = lowercase_lookup.take(raw_codes)
        is_word_char = codes != WORD_SEPARATOR
        starts, ends = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(codes, starts, ends, offsets, np.searchsorted(starts, offsets))

    def spelled(self, start: int, end: int) -> list[str]:
        """Decode the words from index ``start`` (inclusive) to ``end`` (exclusive) as strings."""
        if start >= end:
            return []
        return (
            self.codes[self.starts[start] : self.ends[end - 1]]
            .tobytes()
            .decode("utf-32-le")
            .split()
        )
