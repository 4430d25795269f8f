"""Comparing all rows of a group with each other in tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.session import materialize


def in_blocks(rows: DataFrame, places: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Bring together the rows of each group of ``keys``, sorted by group, at most ``2 * most`` or so at a time.

    ``rows`` has ``id`` and what a comparison needs; ``places`` has the keys and
    ids of all group members.  A group of more than ``most`` rows is dealt into
    blocks, and every two blocks (``low`` and ``high``) form a group of their
    own, so that each pair of rows meets.  ``block`` is the row's own block.
    """
    sizes = places.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    sizes = materialize(sizes.select(*keys, F.ceil(F.col("size") / most).cast("int").alias("blocks")))
    order = [*keys, "low", "high"]
    dealt = (places.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))
    return dealt.join(rows, "id").repartition(*order).sortWithinPartitions(*order)


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id connected with it over the links between places a and b (both directions given)."""
    root, last = ids.copy(), None
    while last is None or (root != last).any():
        last = root.copy()
        np.minimum.at(root, a, last[b])
    return root
