"""Training-data operators against plain Python on small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentwise.llm import components, huffman, language, minhash, mixing, nearest, packing, personal_data, preferences, repeated_text, similar_vectors
from rentwise.llm.tokens import tokenizer_path
from rentwise.session import job_folder, new_version

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(200)]
BASE = " ".join(RNG.choice(WORDS, 60))
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " end"), (4, " ".join(RNG.choice(WORDS, 50))), (5, None), (6, ""), (7, " \n\t"), (8, "one two"), (9, "ONE\ttwo"),
         (10, "x" * 30_000), (11, "é ß don't  stop.\n\n  (a) 12 — «b»"), (12, "ab" * 300)]
SCHEMA = "doc_id long, text string, source string, lang string, id string, n long"


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "s" if i % 2 else None, "en", "extra", 0) for i, t in rows], SCHEMA)


def test_near_duplicates(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(documents(spark)).collect()}
    sets = {}
    for i, t in TEXTS:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for i, s in sets.items():
        linked = [j for j, o in sets.items() if s and o and 100 * len(s & o) >= 85 * len(s | o)]
        assert got[i] == (len(s), min([i, *linked]))
    assert minhash.near_duplicate_groups(documents(spark, [])).count() == 0
    kept = minhash.drop_near_duplicates(documents(spark, TEXTS + TEXTS[:2]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 10, 11, 12]


def test_shingles_of_very_long_texts():
    shingles = lambda text: {k: len(s) for k, s in enumerate(minhash.shingle_sets(pa.array([text])))}
    for size in (3_900_000, 4_100_000, 10_000_000):
        words = [f"w{i % 90_001}" for i in range(size // 7)]
        for start in ("", " "):
            text = start + " ".join(words)
            assert shingles(text) == {0: len({tuple(words[k:k + 5]) for k in range(len(words) - 4)})}
    # Two long words of opposite patterns, which running sums alone can't tell apart.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    one, two = minhash.shingle_sets(pa.array([pattern, pattern.translate(str.maketrans("ab", "ba"))]))
    assert one.tolist() != two.tolist()


def check_repeated_text(spark, texts, parts=4):
    seen = set()
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(documents(spark, texts).repartition(parts)).collect()}
    for i, t in texts:
        b = (t or "").encode()
        gone = np.zeros(len(b), dtype=bool)
        for p in range(len(b) - 99):
            if b[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(b[p:p + 100])
        assert bytes(got[i].kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), gone.sum())


def test_repeated_text(spark):
    check_repeated_text(spark, TEXTS)


def test_a_line_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUSY", 20)
    monkeypatch.setattr(repeated_text, "PLANNED", 2)
    line = " ".join(RNG.choice(WORDS, 25))
    texts = [(i, " ".join([*RNG.choice(WORDS, i % 9), line[i % 5:], *RNG.choice(WORDS, i % 4)])) for i in range(300)]
    common, parts = repeated_text._common_pieces(documents(spark, texts).selectExpr("doc_id as id", "text"))
    assert len(common) and parts.min() > 1
    check_repeated_text(spark, texts + [(400, line + line), (401, None)])
    check_repeated_text(spark, [(i, line[i % 2:]) for i in range(200)], parts=60)  # equal texts in many tasks
    dealt = []
    monkeypatch.setattr(repeated_text, "_sorted_by_key", lambda df, plain=repeated_text._sorted_by_key: dealt.append(df) or plain(df))
    repeated_text.repeated_spans(documents(spark, texts))
    assert dealt[0].groupBy("key").count().agg({"count": "max"}).first()[0] < 100


def test_connected_components(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(5000, i) for i in range(3000, 4990)] + [(i, i + 1) for i in range(6000, 6040)] + [(7, 6020), (9, 9), (8000, 8000)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys([*range(3000), *range(6000, 6041)], 0) | dict.fromkeys([*range(3000, 4990), 5000], 3000)


def test_encoded_corpus_and_packing_round_trip(spark):
    texts = [*TEXTS, (13, "a  <|endoftext|> b<|endoftext|><|startoftext|>c"), (14, "<|endof"), (15, "text|> é\u00a0<|endoftext|>")]
    docs, path = documents(spark, texts), job_folder(spark, "encoded", new_version())
    words, letters = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    huffman.write_encoded(docs, path, words, end_id=1)
    plain = Tokenizer.from_file(words)
    stored, start = {r.id: r for r in huffman.read_encoded(spark, path).collect()}, 0
    for i, t in texts:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        assert (stored[i].start, stored[i].tokens) == (start, ids)
        start += len(ids)
    plain, pieces = Tokenizer.from_file(letters), packing.pack_documents(docs, letters).collect()
    for i, t in texts:
        ids, at = [*plain.encode(t or "", add_special_tokens=False).ids, 0], 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    full: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == full.get(p.sequence_id, 0)
        full[p.sequence_id] = p.offset + p.length
    assert max(full.values()) <= packing.SEQUENCE


def test_vectors(spark):
    x = RNG.normal(size=(300, 20))
    x[1], x[2], x[3] = x[0], x[0] + 0.05 * x[2], 0
    rows = [(i, [float(v) for v in x[i]], i % 2 if i > 4 else 0) for i in range(300)] + [(300, None, 0), (301, [float("nan")] * 20, 0), (302, x[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vector_groups(df).collect()}
    assert len(got) == 303 and got[0] == (2, 0) and got[2] == (2, 0) and got[3] == (0, 3) and got[300] == (0, 300) and got[302] == (0, 302)
    found = nearest.nearest_vectors(df.where("vec_id % 10 = 0"), df).collect()
    unit = x / np.maximum(np.linalg.norm(x, axis=1), 1e-9)[:, None]
    hits = 0
    for q in range(10, 300, 10):
        cosines = unit @ unit[q]
        cosines[[q, 3]] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 29 * 5


def test_neighbours_within_a_large_group_of_near_copies(spark):
    x = RNG.normal(size=(900, 20))
    x[300:] = x[0] + 1e-4 * x[300:]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(df.where("vec_id >= 300 and vec_id % 5 = 0"), df).collect()
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(300, 900, 5):
        cosines = unit @ unit[q]
        cosines[q] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.95 * 120 * 5


def test_personal_data(spark):
    rows = [(1, "a@b.c%d@e.f x.y@z"), (2, "1.2.3.4.5 300.1.1.1"), (3, "é 4111 1111 1111 1111, 4111 1111 1111 1112"), (4, "+1 (743) 555-3824."), (5, None), (6, "9" * 20_000)]
    got = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert got == {1: [("email", 0, 5), ("email", 5, 11)], 2: [("ip", 0, 7)], 3: [("card", 2, 21)], 4: [("phone", 0, 17)], 5: [], 6: []}
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert clean[1] == "[EMAIL][EMAIL] x.y@z" and clean[4] == "[PHONE]." and clean[5] is None


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    rows = [(1, "joe@host.org, ann@host.org and +1 (743) 555-3824"), (2, "from 10.1.2.3"), (3, "4111 1111 1111 1111 or 10.1.2.3 or 10.1.2.4"), (4, "nothing"), (5, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.document_findings(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 0, 0, 1), 2: (0, 1, 0, 0), 3: (0, 2, 1, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}


def test_spelled_out_addresses(spark):
    # Made-up addresses and sentences.
    rows = [(i, f"{WORDS[i]} was at {WORDS[-i][i % 4:]}. {WORDS[i + 1][i % 3:]} wrote to {WORDS[i]}@{WORDS[-i][i % 4:]}.{['com', 'org', 'de'][i % 3]} again") for i in range(1, 150)]
    rows += [(200, "Ask joe (at) host (dot) com. It helps"), (201, "ann [at] mail.host.org"), (202, "ten pieces (at) 4.50 each"), (203, "see (at) noon.then")]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert [clean[i] for i in range(200, 204)] == ["Ask [EMAIL]. It helps", "[EMAIL]", rows[-2][1], rows[-1][1]]


def test_numbers_that_are_no_phones_stay(spark):
    # Made-up numbers and tokens.
    rows = [(i, f"{WORDS[i]} +1 ({200 + i}) 555-{3000 + i} or +{17435550000 + i}, from 10.{i}.120.131, key a{i + 10**11}f") for i in range(1, 100)]
    kept = ["at 1700000000000 ms", "2024-01-31 12:30", "202401311230", "order no. 4711 0815 123", "ISBN 978-3-16-148410-0", "2100a60029d9170a161913d4d019930026318f5d", "sum 123456789012"]
    rows += [(200 + i, t) for i, t in enumerate(kept)] + [(300, "ask (743) 555-3824 now")]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert [clean[200 + i] for i in range(len(kept))] == kept and clean[300] == "ask [PHONE] now"


def test_rare_formats_count_towards_the_precision(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "FITTED_ROWS", 4)
    rows = [(k, x, label) for k in (0, 1) for x, label in ((1.0, 1.0), (0.0, 0.0)) for _ in range(10)] + [(1, 1.0, None)]
    accepted = lambda more: personal_data._accepted(spark.createDataFrame(rows + more, "text_key long, x double, label double"), ["x"]).count()
    assert accepted([]) == 1 and accepted([(0, 0.9, 0.0)] * 3) == 0


def test_mixing(spark):
    rows = [(i, "w " * (1 + i % 40)) for i in range(2000)] + [(5000, None)]
    plan = mixing.mix_sources(documents(spark, rows)).toPandas()
    by_source = plan.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert len(plan) == 2001 and abs(by_source.target.sum() - by_source["size"].sum()) < 1e-3
    assert (abs(by_source.taken / by_source.target - 1) < 0.05).all() and (plan.taken <= 3 * plan["size"]).all()
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_language(spark):
    texts = spark.createDataFrame([("der die das und nicht ist ein", "de"), ("the and of that is not with", "en")], "text string, lang string")
    model = language.learn_prototypes(texts)
    rows = [(1, "das ist nicht"), (2, "that is the"), (3, None), (4, "12 !")]
    got = {r.doc_id: r.lang_pred for r in language.predict_language(documents(spark, rows), model).collect()}
    assert got == {1: "de", 2: "en", 3: "und", 4: "und"}


def test_only_texts_in_the_languages_of_the_corpus_stay(spark):
    some = lambda words: " ".join(RNG.choice(words.split(), 120))
    german, english = "der die das und nicht ist ein wir gehen heute nach hause", "the and of that is not with we are going home today"
    rows = [(i, some(german if i % 2 else english), "de" if i % 2 else "en") for i in range(20)]
    rows += [(20, "zq " * 200, None), (21, "Ja.", None), (22, None, None), (23, "12 34", None), (24, some(german), None), (None, some(english), None), (24, "55", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    kept = [r.doc_id for r in language.in_languages(docs).collect()]
    assert sorted(kept, key=str) == sorted([*range(20), 21, 24, None], key=str)
    assert {r.doc_id % 2 for r in language.in_languages(docs.where("doc_id < 20"), ["de"]).collect()} == {1}
    assert language.in_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(rows)
    assert language.in_languages(docs.limit(0)).count() == 0


def test_any_column_names_and_many_spans(spark):
    # Made-up addresses.
    text = " ".join(f"joe{i}@host{i % 7}.org é" for i in range(20_000))
    docs = spark.createDataFrame([(1, text, "a", 1, 2, 3), (2, "\ufeffa@b.cd\ufeff", "a", 4, 5, 6), (3, None, None, 7, 8, 9)],
                                 "doc_id long, text string, source string, pii_id int, mix_id int, copy int")
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[1].text == " ".join(["[EMAIL] é"] * 20_000) and clean[2].text == "\ufeff[EMAIL]\ufeff" and clean[3].copy == 9
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())


def test_preferences(spark):
    rows = [(1, c, k, "user" if k % 2 == 0 else "assistant", t) for c, turns in ((True, ["hi", "yes", "go", "é!"]), (False, ["hi", "yes", "go", "no"])) for k, t in enumerate(turns)]
    rows += [(2, True, 0, "user", None)]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    assert got[1].prompt_turns == 3 and got[1].prompt.endswith("<|user|>\ngo\n") and got[1].rejected == "<|assistant|>\nno\n"
    span = got[1].chosen_spans[0]
    assert got[1].chosen[span.start:span.end] == "é!" and got[2].prompt == "" and got[2].rejected == ""
