"""Fill-in-the-middle examples against plain Python, and back to the text.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from rentwise.llm import infilling

UNITS = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
_random = random.Random(2)
TEXTS = [(i, "".join(_random.choice(["é", "ab", " ", "\n", "語x", "y" * 9]) for _ in range(i * i * 200))) for i in range(30)]
TEXTS += [(100, "x" * 400_000), (101, " " * 400_000), (102, "a <P> b"), (103, None), (104, ""), (105, " "), (106, "é" * 200_000 + " a"), (106, "other"), (107, "< S> a b <")]


def example(i, text):
    text = text or ""
    units, digest = UNITS.findall(text), hashlib.sha256(f"42:{i}".encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    one, two = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    spm = draws[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_examples(spark):
    docs = spark.createDataFrame([(i, t, [0], 0) for i, t in TEXTS], "doc_id long, text string, units array<int>, id long")
    examples = infilling.fill_in_middle(infilling.frame_texts(docs))
    want = sorted(((i, *example(i, t)) for i, t in TEXTS), key=str)
    assert {"plain", "spm", "psm"} == {w[2] for w in want}
    assert sorted((tuple(r) for r in infilling.example_texts(examples).collect()), key=str) == want
    sha256 = lambda t: hashlib.sha256(t.encode()).hexdigest()
    digests = sorted(((w[0], sha256(w[5])) for w in want), key=str)
    rows = infilling.example_digests(examples).collect()
    assert sorted(((r.id, r.output_sha256) for r in rows), key=str) == digests
    assert sorted(r.restored_sha256 for r in rows) == sorted(sha256(t or "") for _, t in TEXTS)
    assert infilling.fill_in_middle(infilling.frame_texts(docs.limit(0))).count() == 0


def test_only_frames_with_a_cut_are_read_for_it(monkeypatch):
    texts = " ".join(f"w{i}" for i in range(100_000))
    import pyarrow as pa
    batch = next(infilling._frame_texts(iter([pa.record_batch([pa.array([1]), pa.array([texts])], names=["id", "text"])]))).to_pylist()[0]
    text = infilling.FramedText(batch["frames"], batch["units"], batch["chars"])
    assert len(text.frames) > 4
    read = []
    plain = infilling.zstandard.decompress
    monkeypatch.setattr(infilling.zstandard, "decompress", lambda f: read.append(f) or plain(f))
    one, two = text.cut(30_000), text.cut(70_000)
    whole = [w for p in (text.piece((0, 0, 0), one), text.piece(one, two), text.piece(two)) for w, _ in p]
    assert len(set(read)) == 2 and whole.count(True) == len(text.frames) - 2
