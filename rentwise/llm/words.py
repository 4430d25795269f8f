"""Words of whole texts as 64-bit hashes.  A-Z count as a-z; words are separated by space and the control characters 09-0D."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rentwise.llm.arrays import WHITE_SPACE, SubstringHash, byte_letters, spans, utf8

_BLOCK_BYTES = 2_000_000
_LETTERS = byte_letters(11, fold_case=True)
# Longer words are hashed one by one: long patterned words can share a running sum.
_LONG_WORD = 32


def _hashes(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ``texts`` holds the offsets where texts start and the end, which no word crosses."""
    text = ~WHITE_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts] = True
    first, last = text & edge[:-1], text & edge[1:]
    first[1:] |= text[1:] & ~text[:-1]
    last[:-1] |= text[:-1] & ~text[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = SubstringHash(data, _LETTERS).of(starts, ends)
    for k in np.flatnonzero(ends - starts > _LONG_WORD):
        word = data[starts[k]:ends[k]].tobytes().lower()
        hashes[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return starts, hashes


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """One long text in pieces of about a block, cut at white space; a longer word stays whole."""
    at = 0
    while at < len(data):
        end = min(at + _BLOCK_BYTES, len(data))
        while end < len(data) and not WHITE_SPACE[data[end]]:
            ahead = np.flatnonzero(WHITE_SPACE[data[end:end + _BLOCK_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(end + _BLOCK_BYTES, len(data))
        yield data[at:end]
        at = end


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of all texts in order, some texts at a time: their hashes, and where each text's begin (and the last ones end).

    Null counts as empty.  A text of any length is hashed block by block.
    """
    data, offsets = utf8(texts)
    for i, j in spans(offsets, _BLOCK_BYTES):
        block, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        if j == i + 1:
            words = np.concatenate([np.zeros(0, dtype=np.uint64), *(_hashes(p, np.array([0, len(p)]))[1] for p in _pieces(block))])
            yield words, np.array([0, len(words)])
        else:
            starts, words = _hashes(block, at)
            yield words, np.searchsorted(starts, at)
