"""Removing passages that occur earlier in the corpus, by two-stage suffix sorting.

A passage counts as repeated if 100 bytes or more of it also start earlier.
Equal strings of 100 bytes have the same 20-byte pieces.  So the strings of all
documents are dealt out by one of these, chosen by its hash, in segments of
neighbouring strings with the same one; equal segments are settled by their
hashes, and only what differs in part is sorted as text.

Pieces of a line that stands in very many documents are chosen last.  A string
that runs over the end of such a line then goes by its own surroundings, and
only strings inside the line, which are equal everywhere, go by the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.arrays import SubstringHash, byte_letters, key_groups, mix, ranges, spans, utf8
from rentwise.session import materialize
from rentwise.sources.tables import read_table

LENGTH = 100
PIECE = 20
LONGEST_SEGMENT = 256  # strings
# Pieces that occur more often than this are common, at most COMMON of them (the most frequent): every task knows them all.
BUSY = 5_000
COMMON = 1_000_000
# One document in so many is looked at to find them.  This decides how work is split, never what is found.
PLANNED = 20
SORTED_BYTES = 2_000_000
_BLOCK_BYTES = 1_000_000
_LETTERS = byte_letters(21)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    tiles = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    left = np.minimum.accumulate(tiles, axis=1).ravel()
    right = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1:width - 1 + count])


def _repeats_itself(hashes: np.ndarray, lowest: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which segments may hold a string twice: those in which the piece of smallest hash occurs twice."""
    width = LENGTH - PIECE + 1
    edge = np.zeros(width - 1, dtype=np.uint64)
    greatest = ~_lowest(~np.concatenate([edge, lowest, edge]), width)  # of the strings around each piece
    smallest = np.flatnonzero(hashes == greatest)
    twice = np.flatnonzero((hashes[smallest[1:]] == hashes[smallest[:-1]]) & (np.diff(smallest) <= width))
    one, two = smallest[twice], np.append(smallest[twice + 1], np.iinfo(np.int64).max)
    return two[np.searchsorted(one, at)] < at + count + width - 1


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which 63-bit ``values`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    first_bits = np.zeros(1 << 22, dtype=bool)
    first_bits[known >> np.uint64(41)] = True
    found = first_bits[values >> np.uint64(41)]
    maybe = np.flatnonzero(found)
    found[maybe] = known[np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)] == values[maybe]
    return found


def _pieces(data: np.ndarray, texts: np.ndarray, common: np.ndarray) -> tuple[SubstringHash, np.ndarray, np.ndarray, np.ndarray]:
    """Running sums, the hash of each piece (common ones are the largest), the smallest in each string, and which strings don't run over a text's end."""
    sums = SubstringHash(data, _LETTERS)
    piece = np.arange(len(data) - PIECE + 1)
    hashes = sums.of(piece, piece + PIECE) >> np.uint64(1)
    hashes |= _among(hashes, common).astype(np.uint64) << np.uint64(63)
    lowest = _lowest(hashes, LENGTH - PIECE + 1)
    inside = np.zeros(len(lowest) + 1, dtype=bool)
    long = np.diff(texts) >= LENGTH
    inside[ranges(texts[:-1][long], np.diff(texts)[long] - LENGTH + 1)] = True
    return sums, hashes, lowest, inside


def _segments(data: np.ndarray, texts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of all texts (whose first offsets and end ``texts`` holds): key, text hash, start in ``data``, strings, whether one may recur."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    sums, hashes, lowest, inside = _pieces(data, texts, common)
    long = np.diff(texts) >= LENGTH
    first = inside.copy()
    first[1:] &= ~inside[:-1] | np.append(lowest[1:] != lowest[:-1], True)
    first[texts[:-1][long]] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(np.diff(inside.astype(np.int8), append=0) == -1) + 1
    stops = np.minimum(np.append(starts[1:], len(lowest)), ends[np.searchsorted(ends, starts, side="right")] if len(starts) else ends)
    parts = -(-(stops - starts) // LONGEST_SEGMENT)
    whole = np.repeat(np.arange(len(starts)), parts)
    at = starts[whole] + ranges(np.zeros(len(parts), np.int64), parts) * LONGEST_SEGMENT
    count = np.minimum(stops[whole] - at, LONGEST_SEGMENT)
    return lowest[at], sums.of(at, at + count + LENGTH - 1), at, count, _repeats_itself(hashes, lowest, at, count)


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of bounded size: first row, offset within it, bytes and text offsets; a long text is cut with overlap."""
    for i, j in spans(offsets, _BLOCK_BYTES):
        size = int(offsets[j] - offsets[i])
        for at in range(0, size if j == i + 1 else 1, _BLOCK_BYTES):
            end = min(size, at + _BLOCK_BYTES + LENGTH - 1) if j == i + 1 else size
            yield i, at, data[offsets[i] + at:offsets[i] + end], np.array([0, end - at]) if j == i + 1 else offsets[i:j + 1] - offsets[i]


def _count(batches: Iterator[pa.RecordBatch], near: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """How often segments go by each piece; with ``near``, how often each piece stands in strings that go by one of these."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for _, _, block, texts in _blocks(data, offsets):
            if len(block) < LENGTH:
                continue
            _, hashes, lowest, inside = _pieces(block, texts, np.zeros(0, np.uint64))
            if near is None:
                chosen = lowest[inside[:-1] & np.append(True, lowest[1:] != lowest[:-1])]
            else:
                edges = np.zeros(len(hashes) + 1, dtype=np.int32)
                strings = np.flatnonzero(inside[:-1] & _among(lowest, near))
                edges[strings] += 1
                edges[strings + LENGTH - PIECE + 1] -= 1
                chosen = hashes[np.cumsum(edges)[:-1] > 0]
            pieces, n = np.unique(chosen, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pieces.view(np.int64)), pa.array(n.astype(np.int64))], names=["piece", "n"])


def _common_pieces(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Common pieces in ascending order of their hashes, and the parts to split each one's segments into."""
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(PLANNED)) == 0)

    def most_frequent(near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        counts = some.mapInArrow(lambda batches: _count(batches, near), "piece long, n long").groupBy("piece").agg((F.sum("n") * PLANNED).alias("n"))
        found = counts.where(F.col("n") > BUSY).orderBy(F.desc("n"), "piece").limit(COMMON).toArrow()
        pieces, n = found.column("piece").to_numpy().view(np.uint64), found.column("n").to_numpy()
        order = np.argsort(pieces)
        return pieces[order], -(-n[order] // BUSY)

    busy = most_frequent()
    return most_frequent(busy[0]) if len(busy[0]) else busy


def _deal(batches: Iterator[pa.RecordBatch], common: np.ndarray, parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All segments of the texts; ``done`` marks those whose equal stands earlier in the same block.

    Segments that go by a common piece are dealt to several parts, others to part -1.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        data, offsets = utf8(batch.column(1))
        for row, skipped, block, texts in _blocks(data, offsets):
            key, text, at, count, recurs = _segments(block, texts, common)
            place = np.searchsorted(texts, at, side="right") - 1
            doc, start = ids[row + place], at - texts[place] + skipped
            order = np.lexsort((start, doc, text, key))
            key, text, doc, start, count, recurs = (x[order] for x in (key, text, doc, start, count, recurs))
            new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[:len(key)]
            first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            done = (doc != doc[first]) | (start != start[first])
            part = np.full(len(key), -1, dtype=np.int32)
            last = np.flatnonzero(~done & (key >> np.uint64(63) > 0))
            part[last] = mix(doc[last].astype(np.uint64)) % parts[np.searchsorted(common, key[last] & np.uint64((1 << 63) - 1))].astype(np.uint64)
            key = np.where(done, mix(key + np.arange(len(key), dtype=np.uint64)), key)  # spread what is settled
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in (key.view(np.int64), part, text.view(np.int64), doc, start, count.astype(np.int32), done, recurs))],
                                             names=["key", "part", "hash", "id", "start", "strings", "done", "recurs"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the wanted segments."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("wanted").offsets.to_numpy()))
        wanted = batch.column("wanted").flatten()
        start, count = wanted.field("start").to_numpy(), wanted.field("strings").to_numpy()
        ids, first = batch.column("id").to_numpy()[rows], offsets[rows] + start
        for k in range(0, len(rows), 20_000):
            s = slice(k, k + 20_000)
            texts = [data[a:a + n + LENGTH - 1].tobytes() for a, n in zip(first[s], count[s], strict=True)]
            yield pa.RecordBatch.from_arrays([wanted.field("key")[s], pa.array(ids[s]), pa.array(start[s]), pa.array(count[s]), pa.array(texts, pa.binary())],
                                             names=["key", "id", "start", "strings", "text"])


def _words(text: np.ndarray) -> np.ndarray:
    """At each offset, the next eight bytes as one number that sorts like them."""
    padded = np.append(text, np.zeros(LENGTH + 16, np.uint8)).astype(np.uint64)
    word = np.zeros(len(text) + LENGTH + 8, dtype=np.uint64)
    for k in range(8):
        word |= padded[k:k + len(word)] << np.uint64(56 - 8 * k)
    return word


def _sort_directly(at: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Offsets in the order of their next 104 bytes, comparing eight more bytes of what is still equal each time."""
    order = at[np.argsort(word[at], kind="stable")]
    group = np.cumsum(np.append(True, word[order][1:] != word[order][:-1])[:len(order)])
    for k in range(8, LENGTH + 1, 8):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.append(False, same)[:len(group)] | np.append(same, False)[:len(group)])
        if not len(tied):
            break
        part, value = group[tied], word[order[tied] + k]
        inner = np.lexsort((value, part))
        order[tied], value = order[tied][inner], value[inner]
        split = np.zeros(len(group), dtype=np.int64)
        split[tied[1:]] = (part[1:] == part[:-1]) & (value[1:] != value[:-1])
        new = np.append(True, group[1:] != group[:-1])
        group = np.cumsum(new | (split > 0))
    return order


def suffix_order(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Offsets of ``text`` in the order of the suffixes' first 100 bytes, by two-stage sorting.

    Suffixes smaller than their successor are sorted directly.  The others
    follow from one scan over the buckets of equal first bytes: each suffix in
    order puts its predecessor, if larger, next in that one's bucket.
    """
    n = len(text)
    turn = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # last of each run of equal bytes
    rises = np.append(text[turn[:-1]] < text[turn[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(turn, prepend=-1))
    direct = _sort_directly(np.flatnonzero(smaller), word)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(scanned: np.ndarray, c: int) -> np.ndarray:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        later = before[first > c]
        by_byte = later[np.argsort(text[later], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[by_byte])) + 1
        for part in np.split(by_byte, cuts) if len(by_byte) else []:
            waiting[text[part[0]]].append(part)
        return before[first == c]

    for c in range(256):
        wave = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, dtype=np.int64)
        while len(wave):
            out.append(wave)
            wave = induce(wave, c)
        out.append(direct[edges[c]:edges[c + 1]])
        induce(out[-1], c)
    return np.concatenate(out)


def _repeated_strings(lengths: np.ndarray, counts: np.ndarray, text: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and offsets, in order, of all strings in the segments that also start earlier in them."""
    word = _words(text)
    order = suffix_order(text, word)
    segment = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = order[inside[order] < counts[segment[order]]]
    equal = np.ones(max(len(order) - 1, 0), dtype=bool)  # neighbours whose common prefix has 100 bytes
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        equal &= word[order[1:] + k] == word[order[:-1] + k]
    doc, at = ids[segment[order]], starts[segment[order]] + inside[order]
    run = np.cumsum(np.append(True, ~equal)[:len(order)])
    by_place = np.lexsort((at, doc, run))
    run, doc, at = run[by_place], doc[by_place], at[by_place]
    first = np.searchsorted(run, run)
    later = (doc != doc[first]) | (at != at[first])
    doc, at = doc[later], at[later]
    by_place = np.lexsort((at, doc))
    return doc[by_place], at[by_place]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings that also start earlier in segments of the same key."""
    for batch, groups in key_groups(batches, ["key"], 10_000):
        lengths = np.diff(np.frombuffer(batch.column("text").buffers()[1], np.int32)[batch.column("text").offset:][:batch.num_rows + 1]).astype(np.int64)
        sizes = np.add.reduceat(lengths, groups)
        cuts = np.append(groups, batch.num_rows)
        for i, j in spans(np.append(0, np.cumsum(sizes)), SORTED_BYTES):
            part = batch.slice(int(cuts[i]), int(cuts[j] - cuts[i]))
            text = np.frombuffer(b"".join(part.column("text").to_pylist()), dtype=np.uint8)
            doc, at = _repeated_strings(lengths[cuts[i]:cuts[j]], part.column("strings").to_numpy(), text, part.column("id").to_numpy(), part.column("start").to_numpy())
            new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1))[:len(doc)])
            last = np.append(new[1:], len(doc)) - 1 if len(doc) else new
            yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(at[new]), pa.array(at[last] + LENGTH)], names=["id", "start", "end"])


def _sorted_by_key(segments: DataFrame) -> DataFrame:
    """Sort the segments of each key as text."""
    return segments.repartition("key").sortWithinPartitions("key").mapInArrow(_find, "id long, start long, end long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (``id, start, end``; they may overlap) covered by 100-byte strings that also start earlier.

    Earlier means in a document of smaller id, or before in the same document.
    Null texts are empty.  Rows without an id take no part; repeated rows of an
    id are one document.
    """
    rows = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    common, parts = _common_pieces(rows)
    dealt = rows.mapInArrow(lambda batches: _deal(batches, common, parts), "key long, part int, hash long, id long, start long, strings int, done boolean, recurs boolean")
    together = Window.partitionBy("key", "part")
    found = dealt.select(
        "key", "part", "hash", "id", "start", "strings", "done", F.rank().over(Window.partitionBy("key", "part", "hash").orderBy("id", "start")).alias("place"),
        ((F.min("hash").over(together) < F.max("hash").over(together)) | F.col("recurs") | (F.col("part") >= 0)).alias("shared"))
    found = materialize(found.where("done or place > 1 or shared").select(
        "key", "part", "hash", "id", "start", "strings", (F.col("done") | (F.col("place") > 1)).alias("settled")))
    # Each part has found the first of its equal segments; the first of these is the first of all.
    firsts = found.where("not settled and part >= 0").withColumn("settled", F.rank().over(Window.partitionBy("key", "hash").orderBy("id", "start")) > 1)
    found = found.where("settled or part < 0").unionByName(firsts)
    wanted = found.where("not settled").groupBy("id").agg(F.collect_list(F.struct("key", "start", "strings")).alias("wanted"))
    cut = rows.join(wanted, "id").select("id", "text", "wanted").mapInArrow(_cut_out, "key long, id long, start long, strings int, text binary")
    settled = found.where("settled").select("id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    return settled.unionByName(_sorted_by_key(cut))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        removed, runs, kept = [], [], []
        ends = batch.column("spans").offsets.to_numpy()
        flat = batch.column("spans").flatten()
        first, last = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        for k in range(batch.num_rows):
            s, text = slice(ends[k] - ends[0], ends[k + 1] - ends[0]), data[offsets[k]:offsets[k + 1]]
            depth = np.zeros(len(text) + 1, dtype=np.int32)
            np.add.at(depth, np.minimum(first[s], len(text)), 1)
            np.add.at(depth, np.minimum(last[s], len(text)), -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without its repeated bytes: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary)."""
    found = repeated_spans(docs, id_col, text_col).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    joined = rows.join(found, "id", "left").select("id", "text", F.coalesce("spans", none).alias("spans"))
    return joined.mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is repeated in all documents, with a checksum of the bytes that stay."""
    cleaned = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
