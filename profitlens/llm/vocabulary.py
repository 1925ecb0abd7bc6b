"""Files of public tokenizers, and texts as runs of distinct words that are encoded once each."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split into words at a time; a longer document is split alone.
WORD_BLOCK_BYTES = 2 << 20


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def word_runs(texts: pa.Array, separator: str = " ") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, every word's place among them, and where each text starts."""
    lists = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), separator)
    words = lists.flatten().dictionary_encode()
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
    return words.dictionary, words.indices.to_numpy(), starts


def distinct_words(texts: pa.Array, separator: str = " ") -> tuple[list[str], np.ndarray, np.ndarray]:
    """:func:`word_runs` with the words as strings."""
    words, codes, starts = word_runs(texts, separator)
    return words.to_pylist(), codes, starts


def spread(pool: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that start at ``first``, one after the other."""
    ends = np.cumsum(length)
    if not len(ends):
        return pool[:0]
    return pool[np.repeat(first - ends + length, length) + np.arange(ends[-1])]


def encode_words(words: list[str], codes: np.ndarray, starts: np.ndarray,
                 encode: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, joined from the ids of their words, and where each text's ids start."""
    ids = encode(words)
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    first = np.cumsum(size) - size
    length = size[codes]
    ends = np.concatenate([[0], np.cumsum(length)])
    return spread(np.frombuffer(b"".join(ids), "<u4"), first[codes], length), ends[starts]
