"""Scoring texts with a language model learned from the corpus: a weighted backoff automaton over words.

A state stands for the word just read.  It has an arc for every word that
followed it in the training texts, and a failure arc to the state without
memory, which has an arc for every word.  Reading a text from left to right
carries the state and adds up the log probabilities of the arcs taken.

The model grows with the corpus, so no task holds all of it.  Texts are dealt
with in blocks.  Each block asks for the corpus-wide counts of its own words
and word pairs, and builds just the part of the automaton that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.arrays import mix
from rentwise.llm.words import word_hashes
from rentwise.session import materialize
from rentwise.sources.tables import read_table

# A failure arc weighs as much as MASS[0] * n ** MASS[1] sightings of a word seen n times: about its number of different followers.
MASS = (1.5, 0.9)
BLOCK_WORDS = 2_000_000
# Word pairs and words whose counts one task adds up.
BUCKET_KEYS = 4_000_000
# A block is read in lanes of this many words side by side.
LANE = 1024
_END = np.uint64(0x5DEECE66D)  # stands at the end of every text, and so before the next one
_FOLLOWS = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all first bytes before all second ones."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes())


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All texts as word hashes, each text ended by ``_END``, in parts: one row (row, id, learn, tokens in the part) per text, and the tokens."""
    for batch in batches:
        texts = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("row", "id", "learn")])
        first = 0
        for words, cuts in word_hashes(batch.column("text")):
            tokens, ends = np.insert(words, cuts[1:], _END), cuts[1:] + np.arange(1, len(cuts))
            for start in range(0, len(tokens), BLOCK_WORDS):  # more than one for a very long text only
                stop = min(start + BLOCK_WORDS, len(tokens))
                i, j = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
                yield np.vstack([texts[:, first + i:first + j], np.diff(np.minimum(ends[i:j], stop), prepend=start)]), tokens[start:stop]
            first += len(cuts) - 1


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks.  ``words`` are a block's distinct word hashes; ``tokens`` numbers them as they follow each other, after one word of context."""
    block, before = TaskContext.get().partitionId() << 32, np.array([_END])
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def packed() -> pa.RecordBatch:
        texts = np.concatenate([t for t, _ in held], axis=1)
        tokens = np.concatenate([before, *(t for _, t in held)])
        words, places = np.unique(tokens, return_inverse=True)
        columns = [_pack(texts.ravel()), _pack(places.astype(np.uint32)), _pack(words)]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), *(pa.array([c], pa.binary()) for c in columns), pa.array([int(texts[3][texts[2] > 0].sum())]), pa.array([len(tokens)])],
            names=["block", "texts", "tokens", "words", "learned", "size"])

    for part in _parts(batches):
        held.append(part)
        if sum(len(t) for _, t in held) >= BLOCK_WORDS:
            yield packed()
            block, before, held = block + 1, held[-1][1][-1:], []
    if held:
        yield packed()


def _counted(block: dict) -> tuple[np.ndarray, ...]:
    """A block's texts and tokens; its words and word pairs (sorted hashes), how often each stands in training texts, and the pair at each token."""
    words, tokens = _unpack(block["words"], np.uint64), _unpack(block["tokens"], np.uint32)
    texts = _unpack(block["texts"], np.int64).reshape(4, -1)
    learn = np.repeat(texts[2], texts[3])
    pairs, places = np.unique(mix(words[tokens[:-1]] * _FOLLOWS + words[tokens[1:]]), return_inverse=True)
    count = lambda at, n: np.bincount(at, weights=learn, minlength=n).astype(np.uint32)
    return texts, tokens, words, count(tokens[1:], len(words)), pairs, count(places, len(pairs)), places


def _ask(buckets: int):
    """A block's counts of words (kind 1) and pairs (kind 2), cut up by bucket, which is a range of hashes."""
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)

    def slices(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                _, _, words, word_counts, pairs, pair_counts, _ = _counted(block)
                for kind, keys, counts in ((1, words, word_counts), (2, pairs, pair_counts)):
                    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
                    used = np.flatnonzero(np.diff(cuts))
                    cuts = np.append(cuts[used], len(keys))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), block["block"])), pa.array(np.full(len(used), kind)), pa.array(used), slices(keys, cuts), slices(counts, cuts)],
                        names=["block", "kind", "bucket", "keys", "counts"])
    return ask


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer all blocks that asked about one bucket: the total count of each of their keys, in their order."""
    flat = lambda name, dtype: np.frombuffer(b"".join(asked.column(name).to_pylist()), dtype=dtype)
    keys, counts = flat("keys", np.uint64), flat("counts", np.uint32)
    known, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(known)).astype(np.uint64)
    cuts = np.cumsum([0, *(len(k) // 8 for k in asked.column("keys").to_pylist())])
    answers = [_pack(totals[place[i:j]]) for i, j in pairwise(cuts)]
    seen = np.zeros(len(answers), dtype=np.int64)
    seen[0] = np.count_nonzero(totals)
    return pa.table([asked.column("block"), asked.column("kind"), asked.column("bucket"), pa.array(answers, pa.binary()), pa.array(seen)],
                    names=["block", "kind", "bucket", "totals", "seen"])


class BackoffAutomaton:
    """States 0 (no memory) and w + 1 (after word w); arcs of state 0 for all words, of others for the words that followed them.

    Takes the corpus counts of the words, and pairs of them (``before``,
    ``after``) with theirs.  ``total`` and ``distinct`` count all training words.
    """

    def __init__(self, words: np.ndarray, before: np.ndarray, after: np.ndarray, pairs: np.ndarray, total: int, distinct: int):
        self.single = (words + 1) / (total + distinct + 1)
        mass = MASS[0] * np.maximum(words, 1) ** MASS[1]
        self.fail = np.concatenate([[0.0], np.log10(mass / (words + mass))])  # to state 0
        seen = pairs > 0
        before, after, pairs = before[seen], after[seen], pairs[seen]
        keys = (before.astype(np.int64) + 1 << 32) | after
        order = np.argsort(keys)
        self.arcs = np.append(keys[order], np.iinfo(np.int64).max)
        self.weights = np.append(np.log10((pairs + mass[before] * self.single[after]) / (words[before] + mass[before]))[order], 0.0)
        self.root = np.log10(self.single)
        self.next = np.where(words > 0, np.arange(1, len(words) + 1), 0)

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """The log probability of each token after the first, in one pass from left to right.

        The tokens are read in lanes side by side.  Each lane starts in the state
        after the token before it, where a reader of the whole would be too.
        """
        n = len(tokens) - 1
        lanes = -(-n // LANE)
        grid = np.append(tokens[1:], np.zeros(lanes * LANE - n, dtype=tokens.dtype)).reshape(lanes, LANE).T.astype(np.int64)
        out = np.empty(grid.shape)
        state = self.next[tokens[:-1][::LANE]]
        for k, word in enumerate(grid):
            key = (state << 32) | word
            arc = np.searchsorted(self.arcs, key)
            out[k] = np.where(self.arcs[arc] == key, self.weights[arc], self.fail[state] + self.root[word])
            state = self.next[word]
        return out.T.ravel()[:n]


def _score(total: int, distinct: int):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        texts, tokens, words, _, pairs, _, places = _counted(block)
        answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        totals = np.concatenate([_unpack(a, np.uint64) for a in answers.column("totals").to_pylist()]).astype(np.float64)
        single, double = totals[:len(words)], totals[len(words):]
        example = np.zeros(len(pairs), dtype=np.int64)  # a place where each pair stands
        example[places] = np.arange(len(places))
        automaton = BackoffAutomaton(single, tokens[:-1][example], tokens[1:][example], double, total, distinct)
        starts = np.cumsum(texts[3]) - texts[3]
        sums = lambda values: np.add.reduceat(values, starts)
        read = tokens[1:]
        columns = [texts[0], texts[1], texts[3], sums((single[read] > 0).astype(np.int64)), sums(automaton.root[read]), sums(automaton.read(tokens))]
        return pa.table([pa.array(c) for c in columns], names=["row", "id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``learn`` holds.

    Returns one row per input row: the id, ``n_tokens`` (words, and one end),
    ``n_known`` (those seen in training), ``train_tokens`` (size of all training
    texts), ``base_score`` (each word by its own smoothed frequency) and ``score``.
    Null, empty and blank texts hold the end only.  A text of any length is
    scored whole, in parts.  Repeated rows are scored, and learned from, each for
    itself; rows for which ``learn`` is null aren't learned from.  Without
    training texts all words are equally likely.  An empty table gives no rows.
    """
    nameless = F.lit(-1 << 63)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(f"`{id_col}`").cast("long"), nameless).alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.col(f"`{text_col}`").alias("text"))
    blocks = materialize(rows.mapInArrow(_read_blocks, "block long, texts binary, tokens binary, words binary, learned long, size long"))
    learned, size = blocks.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    asked = blocks.select("block", "texts", "tokens", "words").mapInArrow(_ask(1 + size // BUCKET_KEYS), "block long, kind long, bucket long, keys binary, counts binary")
    answers = materialize(asked.groupBy("kind", "bucket").applyInArrow(_add_up, "block long, kind long, bucket long, totals binary, seen long"))
    distinct = answers.where("kind = 1").agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    parts = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(learned, distinct), "row long, id long, n_tokens long, n_known long, base_score double, score double")
    sums = parts.groupBy("row", "id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select(F.nullif("id", nameless).alias(id_col), "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
