"""Approximate nearest neighbours along shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.vectors import matrices, usable
from rentwise.session import materialize
from rentwise.sources.tables import read_table

CURVES = 4
AXES, BITS = 4, 8
# Each curve is cut into this many stretches of equal length; a query looks at its own and REACH on either side.
STRETCHES, REACH = 16, 4
# Vectors compared by one task at a time.
BLOCK = 50_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (whole numbers below 2**bits) along the Hilbert curve through the grid.

    Descends from the coarsest halving to the finest.  At each level the cell's
    half on every axis gives a corner, corners are numbered in Gray-code order,
    and the frame is turned to the sub-cube's entry corner and direction.
    """
    n, axes = cells.shape
    mask = (1 << axes) - 1
    entry, turn = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    index = np.zeros(n, dtype=np.int64)
    weights = 1 << np.arange(axes)

    def rotate(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        by = by % axes
        return ((x >> by) | (x << (axes - by))) & mask

    for level in range(bits - 1, -1, -1):
        corner = rotate(((cells >> level & 1) * weights).sum(axis=1) ^ entry, turn + 1)
        step = corner.copy()
        for shift in range(1, axes):
            step ^= corner >> shift
        index = index << axes | step
        before = np.maximum((step - 1) // 2 * 2, 0)
        start = np.where(step == 0, 0, before ^ before >> 1)
        odd = np.where(step % 2 == 1, step, step - 1)  # trailing ones of this number give the direction
        ones = np.zeros(n, dtype=np.int64)
        run = step > 0
        for k in range(axes):
            run &= (odd >> k & 1) == 1
            ones += run
        entry ^= rotate(start, axes - (turn + 1) % axes)
        turn = (turn + ones % axes + 1) % axes
    return index


def curve_keys(x: np.ndarray) -> np.ndarray:
    """Position of each unit vector on every curve, each over its own random projection with its own shift."""
    rng, keys = np.random.default_rng(x.shape[1]), []
    for _ in range(CURVES):
        plane = np.linalg.qr(rng.normal(size=(max(x.shape[1], AXES), AXES)))[0][:x.shape[1]]
        spread = 1 / (1 + np.exp(-1.7 * np.sqrt(x.shape[1]) * (x @ plane)))  # about even over 0..1
        cells = ((spread + rng.random(AXES)) / 2 * (1 << BITS)).astype(np.int64)
        keys.append(hilbert_index(np.minimum(cells, (1 << BITS) - 1), BITS))
    return np.stack(keys, axis=1)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros((batch.num_rows, CURVES), dtype=np.int64)
        for rows, x in matrices(batch.column("vector")):
            keys[rows] = curve_keys(x)
        at = np.arange(batch.num_rows + 1, dtype=np.int32) * CURVES
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel()))],
                                         names=[*batch.schema.names, "keys"])


def _best(k: int):
    def best(queries: pa.Table, items: pa.Table) -> pa.Table:
        out = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if queries.num_rows and items.num_rows:
            ids = items.column("id").to_numpy()
            x = next(matrices(items.column("vector").combine_chunks()))[1]
            asked = queries.column("id").to_numpy()
            q = next(matrices(queries.column("vector").combine_chunks()))[1]
            for s in range(0, len(q), 256):
                cosines = q[s:s + 256] @ x.T
                cosines[asked[s:s + 256, None] == ids] = -2
                at = max(len(ids) - k, 0)
                limit = np.partition(cosines, at, axis=1)[:, at]
                a, b = np.nonzero((cosines >= limit[:, None] - 1e-12) & (cosines > -1.5))
                score = np.clip((q[s + a] * x[b]).sum(axis=1), -1, 1)  # the same sum for equal vectors, wherever they stand
                order = np.lexsort((ids[b], -np.round(score, 12), a))
                a, b, score = a[order], b[order], score[order]
                rank = np.arange(len(a)) - np.searchsorted(a, a)
                out.append((asked[s + a[rank < k]], ids[b[rank < k]], score[rank < k]))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], names=["query_id", "id", "score"])
    return best


def nearest_vectors(queries: DataFrame, items: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """For each query, the ``k`` items of largest cosine found, other than the query's own id.

    Returns ``query_id, rank, <id_col>, score``, ties going to the smaller id.
    Vectors without a direction take no part; vectors of different length are
    not compared; repeated rows count once.  Of equal items only the k + 1 with
    the smallest ids can be among the nearest, so only these are searched.

    Every item stands on several Hilbert curves.  Each curve is cut at
    quantiles, so stretches hold about as many items whatever the data; a query
    is compared exactly with the items of its own and the neighbouring
    stretches, and the best of all curves are merged.
    """
    def rows(df: DataFrame) -> DataFrame:
        named = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
        return named.where(usable(F.col("vector")) & F.col("id").isNotNull()).dropDuplicates(["id"])

    kind = items.schema[vector_col].dataType.simpleString()
    schema = f"id long, vector {kind}, keys array<long>"
    copies = Window.partitionBy("vector").orderBy("id")
    some = rows(items).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    placed = materialize(some.mapInArrow(_place, schema))
    dim = F.size("vector").alias("dim")
    # A few more bits, drawn from the id, spread equal positions over neighbouring stretches, on each curve in another order.
    spread = lambda df: df.select("id", "vector", dim, F.posexplode("keys").alias("curve", "key")).withColumn(
        "key", F.col("key") * 1024 + F.pmod(F.xxhash64("id", "curve"), F.lit(1024)))
    shares = [i / STRETCHES for i in range(1, STRETCHES)]
    cuts = materialize(spread(placed).groupBy("dim", "curve").agg(
        F.percentile_approx("key", shares, 10_000).alias("cuts"), F.ceil(F.count("*") / (STRETCHES * BLOCK)).cast("int").alias("parts")))
    stretch = F.size(F.filter("cuts", lambda c: c <= F.col("key")))
    on_curve = spread(placed).join(cuts, ["dim", "curve"]).select(
        "id", "vector", "dim", "curve", stretch.alias("stretch"), F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    near = F.sequence(F.greatest(stretch - REACH, F.lit(0)), F.least(stretch + REACH, F.lit(STRETCHES - 1)))
    asked = (spread(rows(queries).mapInArrow(_place, schema)).join(cuts, ["dim", "curve"])
             .select("id", "vector", "dim", "curve", "parts", F.explode(near).alias("stretch"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    keys = ["dim", "curve", "stretch", "part"]
    found = asked.groupBy(*keys).cogroup(on_curve.groupBy(*keys)).applyInArrow(_best(k), "query_id long, id long, score double")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
