"""Language-model scores against a plain reading of the same automaton, one word at a time.  All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from rentwise.llm import language_model

RNG = np.random.default_rng(8)
WORDS = ["".join(RNG.choice(list("abcdEé"), 3)) for _ in range(60)]
TEXTS = [(i, " ".join(RNG.choice(WORDS, 30))) for i in range(40)]
TEXTS += [(40, None), (41, ""), (42, " \n"), (43, "new words only"), (44, TEXTS[0][1]), (44, TEXTS[0][1]), (None, "no id"), (45, " ".join(RNG.choice(WORDS, 5000))), (46, "x" * 5000)]


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), b"\n"]


def test_scores(spark):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in TEXTS], "doc_id long, text string, row long, id long")
    got = sorted((tuple(r) for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()), key=str)
    learned = [tokens(t) for i, t in TEXTS if i is not None and i % 3]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in pairwise([b"\n", *t]))
    total = sum(words.values())
    want = []
    for i, t in TEXTS:
        base = score = 0.0
        before = b"\n"
        for w in tokens(t):
            alone = (words[w] + 1) / (total + len(words) + 1)
            mass = language_model.MASS[0] * words[before] ** language_model.MASS[1]
            base += math.log10(alone)
            score += math.log10((pairs[before, w] + mass * alone) / (words[before] + mass) if words[before] else alone)
            before = w
        want.append((i, len(tokens(t)), sum(w in words for w in tokens(t)), total, base, score))
    for a, b in zip(got, sorted(want, key=str), strict=True):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:])


def test_probabilities_add_up_to_one():
    words, after = np.array([4.0, 2, 0]), np.array([0, 1, 0])
    automaton = language_model.BackoffAutomaton(words, np.array([0, 0, 1]), after, np.array([3.0, 1, 2]), 6, 2)
    unseen = 1 - automaton.single.sum()  # what is left for words outside the corpus
    for before in range(3):
        read = 10 ** np.array([automaton.read(np.array([before, w]))[0] for w in range(3)])
        rest = unseen * 10 ** automaton.fail[before + 1] if words[before] else unseen
        assert abs(read.sum() + rest - 1) < 1e-12


def test_empty_table_and_no_training_texts(spark):
    docs = spark.createDataFrame(TEXTS[:3], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {r.score for r in language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0.0}


def test_a_text_read_in_many_parts(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 7)
    batch = pa.record_batch([pa.array([0, 1, 2]), pa.array([5, 6, 7]), pa.array([True, False, True]), pa.array(["a b c", "", " ".join("abcdefghijklmnopq")])],
                            names=["row", "id", "learn", "text"])
    parts = list(language_model._parts(iter([batch])))
    sizes = np.concatenate([t for t, _ in parts], axis=1)
    assert [int(sizes[3][sizes[0] == k].sum()) for k in range(3)] == [4, 1, 18] and all(len(t) <= 7 for _, t in parts)
