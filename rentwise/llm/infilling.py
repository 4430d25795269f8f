"""Fill-in-the-middle examples from texts kept as seekable compressed frames.

A text is stored as zstandard frames that can each be read alone, with the
number of units (words with the white space before them) and of characters up to
each frame's end.  A cut after a given unit then needs one frame; all others are
taken over as they are, and joined frames are again a valid zstandard file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.arrays import WHITE_SPACE, utf8
from rentwise.session import materialize
from rentwise.sources.tables import read_table

FRAME_BYTES = 1 << 17
PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
# Out of 100 texts, how many are rearranged, and how many of these start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
FRAMED = "id long, frames array<binary>, units array<long>, chars array<long>, marked boolean"
EXAMPLES = "id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def _unit_ends(data: np.ndarray, last: bool) -> np.ndarray:
    """Offsets at which words end; a word at the end of ``data`` counts if the text ends there too."""
    text = ~WHITE_SPACE[data]
    return np.flatnonzero(text & np.append(~text[1:], last)[:len(text)]) + 1


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _frame_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = []
        for k in range(batch.num_rows):
            text, frames, units, chars, at = data[offsets[k]:offsets[k + 1]], [], [0], [0], 0
            while at < len(text):
                end = min(at + FRAME_BYTES, len(text))
                while end < len(text) and text[end] & 0xC0 == 0x80:  # never within a character
                    end += 1
                part = text[at:end]
                more = end < len(text) and not WHITE_SPACE[text[end]]  # the last word goes on in the next frame
                frames.append(compress(part.tobytes()))
                units.append(units[-1] + len(_unit_ends(part, not more)))
                chars.append(chars[-1] + _characters(part))
                at = end
            if len(text) and WHITE_SPACE[text[-1]]:
                units[-1] += 1  # white space after the last word
            raw = text.tobytes()
            rows.append((frames, units[1:], chars[1:], any(m in raw for m in MARKS)))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                         names=["id", "frames", "units", "chars", "marked"])


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store every text as compressed frames: ``id``, ``frames``, ``units`` and ``chars`` up to each frame's end, and ``marked`` if it holds a mark.

    Null and empty texts have no frames.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return materialize(rows.mapInArrow(_frame_texts, FRAMED))


class FramedText:
    """One stored text: finds cuts and gives pieces of it, decompressing only the frames in which cuts lie."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int]):
        self.frames, self.units, self.chars = frames, units, chars

    def cut(self, unit: int) -> tuple[int, int, int]:
        """Where the first ``unit`` units end: the frame, the offset in it, and the characters before."""
        if not unit:
            return 0, 0, 0
        k = int(np.searchsorted(self.units, unit))
        data = np.frombuffer(zstandard.decompress(self.frames[k]), dtype=np.uint8)
        before = self.units[k - 1] if k else 0
        ends = _unit_ends(data, True)
        # What isn't the end of a word in this frame is white space at the end of the text.
        at = int(ends[unit - before - 1]) if unit - before <= len(ends) else len(data)
        return k, at, (self.chars[k - 1] if k else 0) + _characters(data[:at])

    def piece(self, first: tuple[int, int, int], last: tuple[int, int, int] | None = None) -> Iterator[tuple[bool, bytes]]:
        """The text between two cuts, as (whole frame?, bytes)."""
        k, at = first[:2]
        stop, end = last[:2] if last else (len(self.frames), 0)
        while k < stop or (k == stop and end > at):
            if at or k == stop:
                yield False, zstandard.decompress(self.frames[k])[at:end if k == stop else None]
            else:
                yield True, self.frames[k]
            k, at = k + 1, 0


def _joined(parts: Iterable[tuple[bool, bytes]]) -> list[bytes]:
    """Frames of all parts in order; neighbouring loose bytes share a frame."""
    frames, loose = [], b""
    for whole, data in parts:
        if whole:
            frames += [zstandard.compress(loose, 1)] if loose else []
            frames.append(data)
            loose = b""
        else:
            loose += data
    return frames + ([zstandard.compress(loose, 1)] if loose else [])


def rearranged(text: FramedText, seed: str, marked: bool) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """A text's units, form, characters of prefix and middle, and the frames of its example.  ``seed`` decides."""
    n = text.units[-1] if text.units else 0
    draws = [int(hashlib.sha256(seed.encode()).hexdigest()[k:k + 8], 16) for k in range(0, 32, 8)]
    if not n or marked or draws[2] % 100 >= REARRANGED:
        return n, "plain", None, None, text.frames
    one, two = (text.cut(u) for u in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text.piece((0, 0, 0), one), text.piece(one, two), text.piece(two)
    if draws[3] % 100 < SUFFIX_FIRST:
        form, parts = "spm", ((SUFFIX, suffix), (PREFIX, prefix), (MIDDLE, middle))
    else:
        form, parts = "psm", ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle))
    frames = _joined(p for mark, piece in parts for p in ((False, mark), *piece))
    return n, form, one[2], two[2] - one[2], frames


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an example, frame by frame, from nothing but the example and its form."""
    if form == "plain":
        yield from map(zstandard.decompress, frames)
        return
    places = {}
    for k, frame in enumerate(frames):  # a mark never runs over a frame's end, and each occurs once
        data = zstandard.decompress(frame)
        places |= {mark: (k, at) for mark in MARKS if (at := data.find(mark)) >= 0}
    order = sorted(places.values()) + [(len(frames), 0)]
    for mark in (PREFIX, MIDDLE, SUFFIX):
        (k, at), (stop, end) = places[mark], order[order.index(places[mark]) + 1]
        at += len(mark)
        while k < stop or (k == stop and end > at):
            yield zstandard.decompress(frames[k])[at:end if k == stop else None]
            k, at = k + 1, 0


def _arrange(seed: str):
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearranged(FramedText(r["frames"], r["units"], r["chars"]), f"{seed}:{'' if r['id'] is None else r['id']}", r["marked"]) for r in batch.to_pylist()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                             names=["id", "n", "form", "prefix_chars", "middle_chars", "frames"])
    return arrange


def fill_in_middle(framed: DataFrame, seed: str = "42") -> DataFrame:
    """Turn texts stored by :func:`frame_texts` into fill-in-the-middle examples.

    About half of them are cut after two random units into prefix, middle and
    suffix, which are put in another order behind the marks <P>, <M> and <S>;
    the id and ``seed`` alone decide how.  Returns one row per text: the id,
    ``n`` units, ``form`` (plain, psm or spm, after the order of the parts),
    ``prefix_chars`` and ``middle_chars`` (null if plain), and the example as
    ``frames``.  Texts that hold a mark, and null or empty ones, stay plain.
    Repeated rows of an id are cut alike if their texts are.  A text of any length
    is handled frame by frame; an empty table gives no rows.
    """
    return framed.select("id", "frames", "units", "chars", "marked").mapInArrow(_arrange(seed), EXAMPLES)


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples with ``text`` in place of their frames."""
    @F.pandas_udf("string")
    def text(frames):
        return frames.map(lambda f: b"".join(map(zstandard.decompress, f)).decode())
    return examples.select(*[c for c in examples.columns if c != "frames"], text("frames").alias("text"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha256(parts: Iterable[bytes]) -> str:
        digest = hashlib.sha256()
        for part in parts:
            digest.update(part)
        return digest.hexdigest()

    for batch in batches:
        forms, frames = batch.column("form").to_pylist(), batch.column("frames").to_pylist()
        output = [sha256(map(zstandard.decompress, f)) for f in frames]
        original = [sha256(restored(f, form)) for f, form in zip(frames, forms, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(output, pa.string()), pa.array(original, pa.string())],
                                         names=[*batch.schema.names[:-1], "output_sha256", "restored_sha256"])


def example_digests(examples: DataFrame) -> DataFrame:
    """Checksums of each example and of the text restored from it, in place of its frames, which are read one by one."""
    return examples.mapInArrow(_digest, EXAMPLES.replace("frames array<binary>", "output_sha256 string, restored_sha256 string"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with checksums of the examples and of the texts restored from them."""
    examples = fill_in_middle(frame_texts(read_table(spark, data_dir, "documents")))
    return example_digests(examples).withColumnRenamed("id", "doc_id")
