"""Near-duplicate embeddings by cross-polytope hashing, with exact cosines for the pairs that meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.arrays import key_groups
from rentwise.llm.blocks import in_blocks, smallest_reachable
from rentwise.llm.components import connected_components
from rentwise.llm.vectors import hadamard, matrices, usable
from rentwise.session import materialize
from rentwise.sources.tables import read_table

TABLES = 8
# A bucket with more vectors than this is compared block by block, in tasks of two blocks each.
BLOCK = 1000


def cross_polytope_codes(x: np.ndarray) -> np.ndarray:
    """Three bucket codes per table for each row of ``x``.

    A rotation (three rounds of random signs and a Hadamard transform) sends a
    vector to its nearest signed axis.  A table joins two rotations.  Besides
    the nearest pair of axes, each vector also goes to the two buckets that take
    the second nearest axis of one rotation.
    """
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    padded = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, codes = np.random.default_rng(width), []
    for table in range(TABLES):
        axes = []
        for _ in range(2):
            y = padded
            for _ in range(3):
                y = hadamard(y * rng.choice([-1.0, 1.0], width))
            near = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            axes.append(2 * near + (np.take_along_axis(y, near, axis=1) < 0))
        (a, b), (c, d) = axes[0].T, axes[1].T
        codes += [(table * 2 * width + one) * 2 * width + two for one, two in ((a, c), (b, c), (a, d))]
    return np.stack(codes, axis=1)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.zeros((batch.num_rows, 3 * TABLES), dtype=np.int64)
        for rows, x in matrices(batch.column("vector")):
            codes[rows] = cross_polytope_codes(x)
        at = np.arange(batch.num_rows + 1, dtype=np.int32) * codes.shape[1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(codes.ravel()))],
                                         names=[*batch.schema.names, "codes"])


def _met_before(codes: np.ndarray, a: np.ndarray, b: np.ndarray, code: int) -> np.ndarray:
    """Whether rows a and b also share a bucket with a smaller code, where their pair is counted."""
    met = np.zeros(len(a), dtype=bool)
    for k in range(0, codes.shape[1], 3):
        for p in range(k, k + 3):
            for q in range(k, k + 3):
                met |= (codes[a, p] == codes[b, q]) & (codes[a, p] < code)
    return met


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in key_groups(batches, ["label", "dim", "code", "low", "high"], 20_000):
            ends = np.append(starts[1:], batch.num_rows)
            ids, weights = batch.column("id").to_numpy(), batch.column("weight").to_numpy()
            block, code = batch.column("block").to_numpy(), batch.column("code").to_numpy()
            low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
            all_codes = batch.column("codes").flatten().to_numpy().reshape(batch.num_rows, -1)
            units, where = [], np.zeros(batch.num_rows, dtype=np.int64)  # a matrix per vector length, and each row's place in its own
            which = np.zeros(batch.num_rows, dtype=np.int64)
            for rows, x in matrices(batch.column("vector")):
                where[rows], which[rows] = np.arange(len(rows)), len(units)
                units.append(x)
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for s, e in zip(starts, ends, strict=True):
                if e - s < 2:
                    continue
                x = units[which[s]][where[s]:where[s] + e - s]
                near = x @ x.T >= least
                np.fill_diagonal(near, False)
                if low[s] != high[s]:
                    near &= block[s:e, None] != block[None, s:e]
                if not near.any():
                    continue
                a, b = np.nonzero(near)
                new = ~_met_before(all_codes[s:e], a, b, code[s])
                links = np.bincount(a[new], weights=weights[s:e][b[new]], minlength=e - s).astype(np.int64)
                root = smallest_reachable(ids[s:e], a, b)
                linked = near.any(axis=1)
                out.append((ids[s:e][linked], root[linked], links[linked]))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, dtype=np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "links"])
    return compare


def similar_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                          least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept``.  Vectors without a direction (null, zero, or with a null or
    non-finite component), without label or of different length link with
    nothing.  Equal vectors are compared once, with their number as weight.  A
    bucket of any size is compared completely, in blocks; a task returns counts
    and one edge per vector, never pairs.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"),
                          F.col(f"`{vector_col}`").alias("vector"))
    valid = rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    classes = materialize(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")))
    sized = classes.withColumn("dim", F.size("vector"))
    label_type = rows.schema["label"].dataType.simpleString()
    vector_type = rows.schema["vector"].dataType.simpleString()
    hashed = materialize(sized.select("id", "label", "dim", "weight", "vector").mapInArrow(
        _hash, f"id long, label {label_type}, dim int, weight long, vector {vector_type}, codes array<long>"))
    keys = ["label", "dim", "code"]
    placed = in_blocks(hashed.drop("label", "dim"), hashed.select("id", "label", "dim", F.explode("codes").alias("code")), keys, BLOCK)
    found = materialize(placed.mapInArrow(_compare(least), "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    reps = (classes.withColumnRenamed("id", "rep").join(counts, "rep", "left").join(groups, "rep", "left")
            .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                    F.coalesce("component", "rep").alias("component")))
    joined = valid.join(reps, ["label", "vector"]).select("id", "links", "component")
    rest = rows.where(~(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())).select(
        "id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return joined.unionByName(rest).select(
        F.col("id").alias(id_col), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))
