"""Numpy views of Arrow columns, shared by the operators that run Arrow-batched code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space and the control characters 09-0D.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row in them; null counts as empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int32, count=texts.offset + len(texts) + 1)[texts.offset:].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def spans(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every (start, length) pair, one pair after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class SubstringHash:
    """Hashes of any substring of a byte block in constant time, from one running polynomial sum."""

    _BASE = 0x9E3779B97F4A7C15
    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray, letters: np.ndarray):
        """``letters`` gives the 64-bit value of each of the 256 bytes."""
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(letters[data] * self._powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            steps = np.full(size, cls._BASE, dtype=np.uint64)
            steps[0] = 1
            back = np.full(size, pow(cls._BASE, -1, 1 << 64), dtype=np.uint64)
            back[0] = 1
            cls._powers, cls._inverse = np.cumprod(steps), np.cumprod(back)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def byte_letters(seed: int, fold_case: bool = False) -> np.ndarray:
    """A fixed 64-bit value for each byte; with ``fold_case``, A-Z share those of a-z."""
    letters = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        letters[65:91] = letters[97:123]
    return letters


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int = 1) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """From batches sorted by ``keys``, yield batches that end where a key ends, with the start of each key's rows.

    Only the last, unfinished key of a batch is carried over, so memory holds
    one batch and one key.  Small batches are joined up to ``least_rows``.
    """
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    def starts(batch: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(batch.num_rows, dtype=bool)
        new[0] = True
        for k in keys:
            v = batch.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        whole = joined()
        at = starts(whole)
        if len(at) > 1:
            yield whole.slice(0, int(at[-1])), at[:-1]
        held = [whole.slice(int(at[-1]))]
    if held:
        whole = joined()
        yield whole, starts(whole)
