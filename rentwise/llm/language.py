"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds
(multiplies) its letters' vectors, each shifted by its place; a text's vector
bundles (adds) its trigrams' vectors, and a language's prototype bundles its
texts.  A text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.arrays import spans, utf8
from rentwise.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
# A text of at least so many characters must score this much with some language to count as being in one.
JUDGED_LETTERS, LEAST_SCORE = 300, 0.4
# Labelled texts from which a filter learns the languages.
LEARNED_TEXTS = 50_000
_SLOTS = 251
_BLOCK_BYTES = 1_000_000
_letters = np.random.default_rng(5).choice(np.array([-1, 1], dtype=np.int8), (_SLOTS + 1, DIMENSIONS))
_letters[0] = 1  # the edge of a word
_slots: list[np.ndarray] = []


def _slot_table() -> np.ndarray:
    """For each code point, the number of its letter vector: 0 for what isn't a letter, equal for both cases."""
    if not _slots:
        _slots.append(np.fromiter((1 + ord(c.lower()[0]) % _SLOTS if (c := chr(i)).isalpha() else 0 for i in range(0x110000)),
                                  dtype=np.int32, count=0x110000))
    return _slots[0]


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts and the number of the text each comes from."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    points = np.frombuffer("\n".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    letters = np.concatenate([[0], _slot_table()[points], [0]])
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    whole = np.flatnonzero(b)  # the middle is a letter; its neighbours may be edges
    owner = np.repeat(np.arange(len(texts)), lengths + 1)[:len(points)]
    return ((a * (_SLOTS + 1) + b) * (_SLOTS + 1) + c)[whole], owner[whole]


def text_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Vectors of the texts in order, some rows at a time; all zero where a text has no letter."""
    texts = pc.fill_null(texts, "")
    _, offsets = utf8(texts)
    for i, j in spans(offsets, _BLOCK_BYTES):
        codes, owner = _trigrams(texts.slice(i, j - i))
        known, place = np.unique(codes, return_inverse=True)
        out = np.zeros((j - i, DIMENSIONS), dtype=np.float32)
        for k in range(0, len(known), 8192):  # bounds the trigram vectors held at once
            part = known[k:k + 8192]
            first, middle, last = part // (_SLOTS + 1) ** 2, part // (_SLOTS + 1) % (_SLOTS + 1), part % (_SLOTS + 1)
            bound = np.roll(_letters, 2, axis=1)[first] * np.roll(_letters, 1, axis=1)[middle] * _letters[last]
            here = (place >= k) & (place < k + 8192)
            flat = np.bincount(owner[here] * len(part) + place[here] - k, minlength=(j - i) * len(part))
            out += flat.reshape(j - i, len(part)).astype(np.float32) @ bound.astype(np.float32)
        yield out


def learn_prototypes(texts: DataFrame) -> pd.DataFrame:
    """Bundle ``texts`` (text, lang) into one unit vector per language.

    Each task adds up its own texts, so a row per task and language is shuffled
    and a row per language reaches the caller.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = np.array(batch.column("lang").to_pylist(), dtype=object), 0
            for vectors in text_vectors(batch.column("text")):
                here = langs[at:at + len(vectors)]
                at += len(vectors)
                for lang in set(here):
                    sums[lang] = sums.get(lang, np.zeros(DIMENSIONS)) + vectors[here == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": [k for k in sums for _ in range(DIMENSIONS)], "place": list(range(DIMENSIONS)) * len(sums),
             "value": np.concatenate([*sums.values(), np.zeros(0)])},
            schema=pa.schema([("lang", pa.string()), ("place", pa.int32()), ("value", pa.float64())]))

    parts = texts.select("text", "lang").mapInArrow(bundle, "lang string, place int, value double")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    wide = sums.pivot(index="lang", columns="place", values="value").sort_index()
    norms = np.sqrt((wide**2).sum(axis=1))
    return wide[norms > 0].div(norms[norms > 0], axis=0)


class _Judge:
    """Compares texts with the prototypes of languages."""

    def __init__(self, prototypes: pd.DataFrame):
        self.names = np.array([*prototypes.index, UNKNOWN], dtype=object)
        self.vectors = prototypes.to_numpy(dtype=np.float32).reshape(-1, DIMENSIONS)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        best, scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for x in text_vectors(texts):
            norms = np.linalg.norm(x, axis=1)
            known = (norms > 0) & (len(self.vectors) > 0)
            cosines = x @ self.vectors.T / np.maximum(norms, 1e-9)[:, None] if len(self.vectors) else np.zeros((len(x), 1))
            best.append(np.where(known, cosines.argmax(axis=1), len(self.vectors)))
            scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0))
        return self.names[np.concatenate(best)], np.concatenate(scores).astype(np.float64)


def predict_language(docs: DataFrame, prototypes: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``lang_pred`` and ``score``, the cosine with that language, at least 0.

    A text that is null or has no letter, and any text if no language was
    learned, gets ``und`` and 0.  Ties go to the first language by name.  Texts
    of any length are read whole; an empty table gives no rows.
    """
    judge = _Judge(prototypes)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = judge(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned_from(docs: DataFrame) -> pd.DataFrame:
    """Prototypes from all labelled documents that aren't held out."""
    return learn_prototypes(docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull()))


def in_languages(docs: DataFrame, languages: Sequence[str] | None = None, least_score: float = LEAST_SCORE, text_col: str = "text",
                 lang_col: str = "lang", learned_texts: int = LEARNED_TEXTS) -> DataFrame:
    """Keep the rows whose text is in one of ``languages`` (by default any that ``lang_col`` names).

    Rejected are texts in other languages, texts without letters, and texts of
    ``JUDGED_LETTERS`` characters or more that score below ``least_score`` with
    every language, such as endless repetitions; shorter texts score low by
    nature.  Each row is judged by its text alone.  Languages are learned from
    about ``learned_texts`` labelled texts, drawn by a hash of the text; without
    any label there is nothing to compare with, and all rows stay.
    """
    text = F.col(f"`{text_col}`")
    labelled = docs.where(F.col(f"`{lang_col}`").isNotNull() & text.isNotNull()).select(text.alias("text"), F.col(f"`{lang_col}`").alias("lang"))
    share = int(10**6 * min(1.0, learned_texts / max(1, labelled.select("lang").count())))
    prototypes = learn_prototypes(labelled.where(F.pmod(F.xxhash64("text"), F.lit(10**6)) < share))
    if prototypes.empty:
        return docs
    judge, wanted = _Judge(prototypes), set(prototypes.index if languages is None else languages)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            found, scores = judge(texts)
            short = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False) < JUDGED_LETTERS
            yield batch.filter(pa.array(np.array([lang in wanted for lang in found], dtype=bool) & (short | (scores >= least_score))))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return predict_language(docs, learned_from(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
