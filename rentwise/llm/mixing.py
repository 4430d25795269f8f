"""Mixing sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.session import materialize
from rentwise.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Each source's documents are ranked within groups of similar size; groups are split into parts of about this many.
PART_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Words separated by space or the control characters 09-0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Share out the total size over ``sizes`` (source, source_size; one row per source) as ``target``.

    Sources in code-point order, null last, take ``weights`` in turn.  No target
    exceeds ``most_copies`` times its source's size; what that frees is shared
    among the others by weight, until all of them keep to it.  A source reaches
    its limit before another if its limit per weight is lower, so one pass in
    that order finds who is limited.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size").cast("double") * most_copies
    s = sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (turn + 1).cast("int"))).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    s = s.withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                     / F.sum("weight").over(onward))
    free = F.col("limit") > F.col("level") * F.col("weight")
    shared = F.max(F.when(free, F.col("level"))).over(every)
    return s.select("source", "source_size", F.when(free, F.col("weight") * shared).otherwise(F.col("limit")).alias("target"))


def size_band(size: Column) -> Column:
    """A number that documents of similar size share."""
    return F.floor(F.log2(size + 1) * 16).cast("int")


def systematic_copies(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``copies`` to ``docs`` (id, source, size, band, parts, expected decimal): how often the sample takes each document.

    Each source's documents stand in a fixed order; their expected copies are
    summed up along it, a random offset is added once per source, and a document
    is taken once per whole number that its step crosses.  The order goes by
    size, so that long and short documents are taken alike.  The running sum has
    two levels, within bands of similar size (dealt into ``parts``) and over
    these groups of a source; no task needs a whole source.
    """
    group = F.struct("band", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    placed = docs.withColumn("group", group)
    totals = placed.groupBy("source", "group").agg(F.sum("expected").alias("total"))
    along = Window.partitionBy("source").orderBy("group")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000)
    earlier = F.sum("total").over(along.rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(F.col("source").alias("s"), F.col("group").alias("g"),
                           (F.coalesce(earlier, F.lit(0)).cast("decimal(38,12)") + offset.cast("decimal(7,6)")).alias("base"))
    within = Window.partitionBy("source", "group").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn("upto", F.sum("expected").over(within))
    joined = summed.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g")))
    end = F.col("base") + F.col("upto")
    return joined.withColumn("copies", (F.floor(end) - F.floor(end - F.col("expected"))).cast("long")).drop("band", "parts", "group", "upto", "s", "g", "base")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often a mix of the sources takes each document.

    Size is the number of words.  Returns one row per input row: the id,
    ``source``, ``size``, ``source_size``, ``target`` (words wanted of its
    source), ``copies`` and ``taken`` (copies times size).  Null texts have size
    0; a null source is a source of its own; repeated rows are taken each for
    itself; an empty table gives no rows; a text of any length counts whole.  The
    result depends on the input only.  A source's taken words differ from its
    target by about the size of one document of each size band at most.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                       word_count(F.col(f"`{text_col}`")).alias("size"))
    rows = materialize(rows.withColumn("band", size_band(F.col("size"))))  # so that words are counted once
    bands = rows.groupBy("source", "band").agg(F.sum("size").alias("band_size"), F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")), weights, most_copies)
    named = bands.withColumnsRenamed({"source": "s", "band": "b"}).join(targets, F.col("s").eqNullSafe(F.col("source"))).select("s", "b", "parts", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    expected = F.least(F.floor(rate * 1e12) / F.lit(1e12), F.lit(float(most_copies))).cast("decimal(16,12)")
    planned = rows.join(named, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b"))).drop("s", "b").withColumn("expected", expected)
    return systematic_copies(planned).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    Rows without an id are taken as the mix decides for one of them; repeated
    rows of an id share one decision.
    """
    plan = mix_sources(docs, id_col, text_col, source_col)
    plan = plan.groupBy(F.col(id_col).alias("id")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    named = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])  # the columns may have any names
    taken = named.join(plan, F.col(f"c{docs.columns.index(id_col)}").eqNullSafe(F.col("id")))
    once = taken.select(*named.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
    return once.toDF(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents with the default weights."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
