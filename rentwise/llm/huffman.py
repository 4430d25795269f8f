"""Token ids stored as canonical Huffman codes in independent blocks.

An encoded corpus is a folder with two Parquet tables.  ``codebook`` has the
code length of each id; canonical codes follow from the lengths.  ``blocks`` has
a row per block: the documents' ids and token counts, the bits, and the bit
offset of every 64th token, from which decoding can start anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.tokens import PieceEncoder, tokenizer_path
from rentwise.session import job_folder, materialize, new_version
from rentwise.sources.tables import read_table

LONGEST_CODE = 20
STEP = 64  # tokens between two checkpoints
BLOCK_TOKENS = 1 << 18  # a block ends with the document that reaches this many


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix codes of at most ``longest`` bits (package-merge); 0 where the count is 0."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights, merged, levels = counts[used].astype(np.int64), np.zeros(0, dtype=np.int64), []
    for _ in range(longest):
        even = len(merged) // 2 * 2
        both = np.concatenate([weights, merged[:even:2] + merged[1:even:2]])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(np.cumsum(order < len(weights)))
    take = 2 * len(weights) - 2
    for single in reversed(levels):
        n = int(single[take - 1]) if take else 0
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Codebook:
    """Canonical codes: shorter before longer, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.width = int(lengths.max(initial=1))
        steps = np.left_shift(1, self.width - self.lengths[order])
        firsts = np.cumsum(steps) - steps
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = firsts >> (self.width - self.lengths[order])
        self.symbol = np.zeros(1 << self.width, dtype=np.uint32)  # by the next bits of the stream
        self.symbol[:int(steps.sum())] = np.repeat(order, steps)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offset of every STEP-th one."""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        wide = self.codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
        words = np.zeros((int(lengths.sum()) >> 5) + 3, dtype=np.uint32)
        starts = np.flatnonzero(np.diff(at >> 5, prepend=-1))
        place = (at >> 5)[starts]
        words[place] |= np.bitwise_or.reduceat((wide >> np.uint64(32)).astype(np.uint32), starts)
        words[place + 1] |= np.bitwise_or.reduceat(wide.astype(np.uint32), starts)
        return words.astype(">u4").tobytes(), at[::STEP]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids in ``bits``; all stretches between checkpoints advance together."""
        raw = np.frombuffer(bits, dtype=np.uint8).astype(np.uint32)
        ahead = raw[:-3] << np.uint32(24) | raw[1:-2] << np.uint32(16) | raw[2:-1] << np.uint32(8) | raw[3:]
        at, out = checkpoints.astype(np.int64), np.zeros((STEP, len(checkpoints)), dtype=np.uint32)
        for k in range(STEP):
            here = ahead[np.minimum(at >> 3, len(ahead) - 1)] << (at & 7).astype(np.uint32)
            out[k] = self.symbol[here >> np.uint32(32 - self.width)]
            at += self.lengths[out[k]]
        return out.T.ravel()[:count]


def _tokenize(path: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = PieceEncoder.of(path).encode(batch.column(1), end_id)
            small = ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids
            for k in range(0, batch.num_rows, 1000):
                rows = range(k, min(k + 1000, batch.num_rows))
                wide = [small[at[i]:at[i + 1]].tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, len(rows)), pa.array(np.diff(at[k:k + len(rows) + 1])), pa.array(wide, pa.binary())],
                                                 names=["id", "n", "ids"])
    return tokenize


def _ids(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, dtype=np.uint16 if len(raw) == 2 * n else np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for n, raw in zip(batch.column("n").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            found = np.bincount(_ids(raw, n))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[:len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(total[used])], names=["token", "count"])


def _write_blocks(book: Codebook):
    def block(number: int, docs: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        bits, checkpoints = book.encode(ids)
        return pa.RecordBatch.from_pylist(
            [{"shard": TaskContext.get().partitionId(), "block": number, "docs": docs, "lengths": [len(p) for p in parts],
              "tokens": len(ids), "bits": bits, "checkpoints": checkpoints.astype("<i8").tobytes()}],
            schema=pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                              ("tokens", pa.int64()), ("bits", pa.binary()), ("checkpoints", pa.binary())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, docs, parts = 0, 0, [], []
        for batch in batches:
            for doc, n, raw in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "ids")), strict=True):
                docs.append(doc)
                parts.append(_ids(raw, n))
                size += n
                if size >= BLOCK_TOKENS:
                    yield block(number, docs, parts)
                    number, size, docs, parts = number + 1, 0, [], []
        if docs:
            yield block(number, docs, parts)
    return write


def write_encoded(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in ascending id order into the new folder ``path``.

    Null texts count as empty and hold the end id only; repeated rows are all
    written; rows without an id come first; an empty table gives an empty folder
    of two tables.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ids = materialize(rows.mapInArrow(_tokenize(tokenizer, end_id), "id long, n long, ids binary"))
    counts = ids.select("n", "ids").mapInArrow(_count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")).toPandas()
    total = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    total[counts["token"].to_numpy(dtype=np.int64)] = counts["count"]
    lengths = code_lengths(total)
    used = np.flatnonzero(lengths)
    spark = docs.sparkSession
    spark.createDataFrame([(int(t), int(lengths[t])) for t in used], "token long, length int").coalesce(1).write.parquet(f"{path}/codebook")
    ordered = ids.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_write_blocks(Codebook(lengths)), "shard int, block int, docs array<long>, lengths array<long>, tokens long, "
                       "bits binary, checkpoints binary").write.parquet(f"{path}/blocks")


def read_codebook(spark: SparkSession, path: str) -> Codebook:
    stored = spark.read.parquet(f"{path}/codebook").toPandas()  # at most one row per id of the vocabulary
    lengths = np.zeros(int(stored["token"].max()) + 1 if len(stored) else 1, dtype=np.int64)
    lengths[stored["token"].to_numpy(dtype=np.int64)] = stored["length"]
    return Codebook(lengths)


def read_encoded(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an encoded corpus: ``id, start`` (tokens of all before it), ``tokens`` (array of ids)."""
    return _decoded(spark, path, digest=False)


def _decoded(spark: SparkSession, path: str, digest: bool) -> DataFrame:
    book = read_codebook(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ids = book.decode(b["bits"], np.frombuffer(b["checkpoints"], dtype="<i8"), b["tokens"])
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                if digest:
                    last = pa.array([zlib.crc32(ids[s:e].astype("<u4").tobytes()) for s, e in zip(starts, ends, strict=True)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(b["docs"], pa.int64()), pa.array(starts + b["first"]), pa.array(ends - starts), last],
                                                 names=["id", "start", "n_tokens", "ids_crc32" if digest else "tokens"])

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("shard", "block", "tokens")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("size")).select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("first", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(shards, "shard").select(
        "shard", "block", (F.col("first") + F.col("before")).alias("first"))
    located = blocks.join(firsts, ["shard", "block"]).select("docs", "lengths", "tokens", "bits", "checkpoints", "first")
    return located.mapInArrow(decode, f"id long, start long, n_tokens long, {'ids_crc32 long' if digest else 'tokens array<int>'}")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and list them as read back from the files, with a checksum of their ids."""
    path = job_folder(spark, "encoded", new_version())
    write_encoded(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return _decoded(spark, path, digest=True).withColumnRenamed("id", "doc_id")
