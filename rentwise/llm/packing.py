"""Packing documents into sequences of fixed length by cutting-stock column generation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.tokens import PieceEncoder, tokenizer_path
from rentwise.session import materialize
from rentwise.sources.tables import read_table

SEQUENCE = 1024
# Lengths are planned in units of so many tokens, rounded up; the plan's size depends on this, never on the data.
UNIT = 8
# The plan may use this share more sequences than any plan needs.
GAP = 0.002
# Pieces of a size are numbered in so many parts, or more where a part would hold over PART_PIECES of all pieces.
RANK_PARTS, PART_PIECES = 256, 500_000


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Of all ways to fill ``room``, the one of greatest total price (dynamic program over the room used)."""
    worth, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fits = np.searchsorted(sizes, c, side="right")
        worth[c], choice[c] = worth[c - 1], -1
        if fits:
            options = prices[:fits] + worth[c - sizes[:fits]]
            k = int(options.argmax())
            if options[k] > worth[c] + 1e-12:
                worth[c], choice[c] = options[k], k
    pattern, c = np.zeros(len(sizes), dtype=np.int64), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= sizes[choice[c]]
    return float(worth[room]), pattern


def cutting_plan(demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Patterns to cut ``demand[s]`` pieces of every size s up to ``room``: (times used, pieces of each size).

    Solves the linear program over patterns by column generation, rounds the
    result down, and puts the few pieces left over where they fit best.
    """
    sizes = np.flatnonzero(demand)
    left = demand.astype(np.int64).copy()
    plan: list[tuple[int, np.ndarray]] = []
    if len(sizes):
        times = room // sizes
        patterns = np.diag(times).astype(np.int64)  # a column per pattern in use, at first of one size each
        inverse, use = np.diag(1.0 / times), demand[sizes] / times
        fewest = (1 + GAP) * (sizes * demand[sizes]).sum() / room  # no plan needs fewer than its pieces fill
        while use.sum() > fewest:
            prices = inverse.sum(axis=0)
            value, new = _best_pattern(prices, sizes, room)
            if value <= 1 + 1e-9 or use.sum() * (1 - 1 / value) <= GAP * use.sum():
                break
            change = inverse @ new
            ratios = np.full(len(use), np.inf)
            np.divide(use, change, out=ratios, where=change > 1e-9)
            out = int(ratios.argmin())
            step = max(ratios[out], 0.0)
            use = np.maximum(use - step * change, 0.0)
            use[out] = step
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            patterns[:, out] = new
        for k in range(len(use)):
            n = int(use[k] + 1e-9)
            full = np.zeros(room + 1, dtype=np.int64)
            full[sizes] = patterns[:, k]
            if n and (n * full <= left).all():
                plan.append((n, full))
                left -= n * full
    bins: list[list[int]] = []
    free: list[int] = []
    for size in range(room, 0, -1):
        for _ in range(int(left[size])):
            fitting = [k for k, f in enumerate(free) if f >= size]
            if fitting:
                k = min(fitting, key=free.__getitem__)
                bins[k].append(size)
                free[k] -= size
            else:
                bins.append([size])
                free.append(room - size)
    return plan + [(1, np.bincount(b, minlength=room + 1)) for b in bins]


def _cut(path: str, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = PieceEncoder.of(path).encode(batch.column(1), end_id)
            tokens = np.diff(at)
            counts = -(-tokens // SEQUENCE)
            row = np.repeat(np.arange(batch.num_rows), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEQUENCE
            length = np.minimum(SEQUENCE, tokens[row] - start)
            first = at[row] + start
            sums = [zlib.crc32(ids[s:s + n].astype("<u4").tobytes()) for s, n in zip(first, length, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *(pa.array(c, pa.int64()) for c in (start, length, sums, tokens[row]))],
                                             names=["id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _place(plan: list[tuple[int, np.ndarray]]):
    """Assign the piece of rank r among those of its size to a sequence."""
    size, upto, first, each, base = [], [], [], [], 0
    supplied = np.zeros(SEQUENCE // UNIT + 1, dtype=np.int64)
    for times, pattern in plan:
        for s in np.flatnonzero(pattern):
            size.append(s)
            upto.append(supplied[s])
            first.append(base)
            each.append(pattern[s])
            supplied[s] += times * pattern[s]
        base += times
    order = np.lexsort((upto, size))
    size, upto, first, each = (np.array(x, dtype=np.int64)[order] for x in (size, upto, first, each))
    keys = (size << 48) + upto

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            k = np.searchsorted(keys, (batch.column("units").to_numpy() << 48) + rank, side="right") - 1
            sequence = first[k] + (rank - upto[k]) // each[k] if len(rank) else rank
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence)], names=[*names, "sequence_id"])
    return place


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all texts into sequences of at most 1024 ids with little padding.

    Returns one row per piece: the id, ``start`` and ``length`` within the
    document, a checksum of its ids, ``doc_tokens``, and the ``sequence_id`` and
    ``offset`` at which it lies.  Documents are cut every 1024 ids.  Null and
    empty texts hold the end id only; repeated rows and rows without an id are
    packed each for itself; an empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    pieces = materialize(rows.mapInArrow(_cut(tokenizer, end_id), "id long, start long, length long, ids_crc32 long, doc_tokens long"))
    sized = pieces.withColumn("units", F.ceil(F.col("length") / UNIT).cast("long")).withColumn(
        "part", F.pmod(F.xxhash64("id", "start"), F.lit(max(RANK_PARTS, -(-pieces.count() // PART_PIECES)))))
    counts = materialize(sized.groupBy("units", "part").agg(F.count("*").alias("pieces")))
    demand = np.zeros(SEQUENCE // UNIT + 1, dtype=np.int64)
    for units, n in counts.groupBy("units").agg(F.sum("pieces")).collect():  # a row per size
        demand[units] = n
    earlier = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("units", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base"))
    along = Window.partitionBy("units", "part").orderBy("id", "start", "ids_crc32")
    ranked = (sized.withColumn("row", F.row_number().over(along)).join(bases, ["units", "part"])
              .withColumn("rank", (F.col("base") + F.col("row") - 1).cast("long")).drop("row", "base", "part"))
    placed = ranked.mapInArrow(_place(cutting_plan(demand, SEQUENCE // UNIT)),
                               "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
