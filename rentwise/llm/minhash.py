"""Near-duplicate documents by MinHash over five-word shingles, confirmed on the full shingle sets.

Signatures keep both the smallest and the largest value under each hash
function, so one evaluation gives two signature values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.arrays import key_groups, mix
from rentwise.llm.blocks import in_blocks, smallest_reachable
from rentwise.llm.components import connected_components
from rentwise.llm.words import word_hashes
from rentwise.session import materialize
from rentwise.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 7
_FUNCTIONS = BANDS * ROWS // 2
PIVOTS = 4
# Documents of a large bucket that one task compares with as many others at a time.
BLOCK = 500
_rng = np.random.default_rng(12)
_A = _rng.integers(0, 1 << 32, _FUNCTIONS, dtype=np.uint32) | np.uint32(1)
_B = _rng.integers(0, 1 << 32, _FUNCTIONS, dtype=np.uint32)
_WORD = _rng.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_ROW = _rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND = _rng.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def _shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of shingle hashes; a shorter text counts as one shingle, an empty one has none."""
    n = len(words)
    if n < SHINGLE_WORDS:
        return mix((words * _WORD[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)) if n else words
    total = words[:n - SHINGLE_WORDS + 1] * _WORD[0]
    for k in range(1, SHINGLE_WORDS):
        total += words[k:n - SHINGLE_WORDS + 1 + k] * _WORD[k]
    return np.unique(mix(total))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of every text, in order."""
    for words, cuts in word_hashes(texts):
        for first, last in pairwise(cuts):
            yield _shingles(words[first:last])


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature of smallest and largest hash values."""
    low, high = np.full(_FUNCTIONS, 0xFFFFFFFF, dtype=np.uint32), np.zeros(_FUNCTIONS, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        values = np.multiply.outer(_A, short[k:k + 2048])
        values += _B[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    rows = np.concatenate([low, high]).reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _ROW).sum(axis=1, dtype=np.uint64) + _BAND).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, f1, f2, bands = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            n.append(len(s))
            f1.append(s.sum(dtype=np.uint64))
            f2.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            bands.append(_bands(s) if len(s) else np.zeros(0, dtype=np.int64))
        at = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
        flat = np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(n, dtype=np.int64)), pa.array(np.array(f1, dtype=np.uint64).view(np.int64)),
             pa.array(np.array(f2, dtype=np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))],
            names=["id", "n", "f1", "f2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))],
                                         names=["rep", "shingles"])


def _compare(percent: int):
    """Compare all documents of a bucket by their sets; give each one linked the smallest id it is connected with there."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in key_groups(batches, ["bucket", "low", "high"], 500):
            ids, component = batch.column("id").to_numpy(), batch.column("component").to_numpy()
            out = [np.zeros((2, 0), dtype=np.int64)]
            for s, e in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
                if (component[s:e] == component[s]).all():
                    continue
                sets = batch.column("shingles").slice(s, e - s)
                sizes = np.diff(sets.offsets.to_numpy())
                _, place, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
                common = times > 1  # other shingles are in no intersection
                column, owner = (np.cumsum(common) - 1)[place], np.repeat(np.arange(e - s), sizes)
                keep = common[place]
                column, owner = column[keep], owner[keep]
                order = np.argsort(column, kind="stable")
                column, owner = column[order], owner[order]
                shared = np.zeros((e - s, e - s), dtype=np.float32)
                for k in range(0, int(common.sum()), 4096):
                    i, j = np.searchsorted(column, [k, k + 4096])
                    has = np.zeros((e - s, 4096), dtype=np.float32)
                    has[owner[i:j], column[i:j] - k] = 1
                    shared += has @ has.T
                linked = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
                a, b = np.nonzero(linked)
                root = smallest_reachable(ids[s:e], a, b)
                out.append(np.stack([ids[s:e], root])[:, root != ids[s:e]])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], names=["a", "b"])
    return compare


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` percent of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept``.  Texts
    without words (null, empty, white space) are linked with nothing.  Repeated
    rows form one group; rows without an id are kept and not compared.

    Texts with the same shingle set stand for each other through their smallest
    id.  Documents that share a band key form a bucket.  First, each bucket's
    members are compared with a few of them (pivots), which connects most copies
    at a cost in proportion to the bucket's size.  Then the other members of
    buckets that still hold several groups are compared with each other in
    blocks; such a task returns one link per document, never pairs.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = materialize(rows.mapInArrow(_signatures, "id long, n long, f1 long, f2 long, bands array<long>"))
    classes = signed.where("n > 0 and id is not null").groupBy("n", "f1", "f2")
    reps = classes.agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    members = reps.select("rep", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    active = materialize(members.join(shared, "bucket"))
    sets = materialize(rows.join(active.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
                       .dropDuplicates(["id"]).mapInArrow(_sets, "rep long, shingles array<long>"))
    slot = F.pmod(F.xxhash64("rep", "bucket"), F.lit(PIVOTS))
    pivots = materialize(active.groupBy("bucket", slot.alias("slot")).agg(F.min(F.struct("rep", "n")).alias("p")))
    pairs = (active.join(pivots, "bucket").where((F.col("rep") != F.col("p.rep")) & (100 * F.least("n", "p.n") >= percent * F.greatest("n", "p.n")))
             .select(F.least("rep", "p.rep").alias("a"), F.greatest("rep", "p.rep").alias("b")).distinct())
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    union = F.size("x.shingles") + F.size("y.shingles") - both
    links = materialize(pairs.join(sets.alias("x"), F.col("a") == F.col("x.rep")).join(sets.alias("y"), F.col("b") == F.col("y.rep"))
                        .where(100 * both >= percent * union).select("a", "b"))
    labels = connected_components(links).select(F.col("node").alias("rep"), "component")
    rest = active.join(pivots.select("bucket", F.col("p.rep").alias("rep")), ["bucket", "rep"], "left_anti")
    rest = materialize(rest.join(labels, "rep", "left").select("bucket", F.col("rep").alias("id"), F.coalesce("component", "rep").alias("component")))
    open_ = rest.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("bucket")
    met = in_blocks(sets.withColumnRenamed("rep", "id"), rest.join(open_, "bucket"), ["bucket"], BLOCK)
    more = materialize(met.mapInArrow(_compare(percent), "a long, b long"))
    labels = connected_components(links.unionByName(more)).select(F.col("node").alias("rep"), "component")
    groups = reps.select("n", "f1", "f2", "rep")
    groups = groups.join(labels, "rep", "left")
    groups = groups.select("n", "f1", "f2", F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", "n", "f1", "f2").join(groups, ["n", "f1", "f2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; repeated rows of an id count once."""
    groups = near_duplicate_groups(docs, id_col, text_col, percent)
    keep = groups.where("kept").select(id_col).distinct()
    named = docs.where(F.col(f"`{id_col}`").isNotNull()).join(keep, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(docs.where(F.col(f"`{id_col}`").isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at 85 percent overlap."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
