"""Near duplicates against all pairs, and toxicity on held-out texts, on random texts made up here."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from kinlog.llm import jaccard, toxicity
from kinlog.llm.components import components


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "a b", "A b", "a b c"]
    for size in (6, 40, 70, 90, 300):
        for _ in range(6):
            words = [str(rng.randrange(10**6)) for _ in range(size)]
            for edits in (0, 0, 1, 2, size // 40, size // 25):
                copy = words[:]
                for _ in range(edits):
                    copy[rng.randrange(size)] = str(rng.randrange(10**6))
                texts.append(" ".join(copy + ["tail"] * rng.randrange(2)))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_similar(docs).collect()}
    assert rows == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = [r.doc_id for r in jaccard.one_of_each(docs.union(docs)).collect()]
    assert sorted(kept) == sorted(set(group))


def test_pairs_get_their_texts_by_one_shuffle(spark):
    texts = [" ".join(str(k) for k in range(50 * (i // 2), 50 * (i // 2) + 40 + i % 2)) for i in range(8)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sketched = jaccard._sketches(docs).select("doc_id", F.struct("doc_id", "n_shingles", *jaccard._SKETCH).alias("own"))
    pairs = spark.createDataFrame([(1, 0), (3, 2), (5, 4), (6, 0)], "a long, b long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables of any size
    try:
        similar = jaccard._similar(pairs, sketched, docs)
        assert similar._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted(map(tuple, similar.collect())) == [(1, 0), (3, 2), (5, 4)]
        repeated = jaccard._similar(pairs, sketched, docs.union(docs))
        assert sorted(map(tuple, repeated.collect())) == [(1, 0), (3, 2), (5, 4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_texts_are_told_apart_by_their_wide_sketches(spark):
    rng = random.Random(8)
    base = [str(rng.randrange(10**9)) for _ in range(3000)]
    edited = lambda size, edits: " ".join("x" if i % 100 == 5 and i < 100 * edits else w for i, w in enumerate(base[:size]))
    texts = [edited(2040, 0), edited(2080, 20), edited(1010, 0), edited(1060, 5)]  # the sizes lie on both sides of a power of two
    texts += [" ".join(str(rng.randrange(10**9)) for _ in range(3000)) for _ in range(4)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = jaccard._sketches(docs)
    pairs = rows.alias("x").join(rows.alias("y"), (F.col("x.doc_id") < F.col("y.doc_id")) & jaccard._near("x", "y"))
    ids = ["x.doc_id", "y.doc_id"]
    unlike = {(a, b) for a in range(4, 8) for b in range(a + 1, 8)}
    assert set(map(tuple, pairs.select(ids).collect())) == {(0, 1), (2, 3)} | unlike
    assert set(map(tuple, pairs.where(jaccard._near_in_full("x", "y")).select(ids).collect())) == {(0, 1), (2, 3)}
    assert {r.doc_id: r.component_id for r in jaccard.link_similar(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 7}


def test_many_long_pairs_are_compared_in_little_memory():
    rng = random.Random(9)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(10_000)) for _ in range(200)]
    rows = {"a": range(1, 200), "b": range(199), "text_a": texts[1:], "text_b": texts[:-1]}
    rows = {k: [*v, v[5]] for k, v in rows.items()}
    rows["b"][-1], rows["text_b"][-1] = 500, rows["text_a"][-1] + " end"
    batch = pa.RecordBatch.from_pydict(rows)
    tracemalloc.start()
    try:
        found = [r for part in jaccard.keep_similar(iter([batch])) for r in part.to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
    assert found == [{"a": 6, "b": 500}]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(300)}" for _ in range(80)]
        if toxic := i % 4 == 0:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["badword", "slur"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 3 != 0)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 300)
    assert right >= 95 and 0 <= scores[900] == scores[901] <= 1
    nothing = toxicity.train(docs, labels.where("false"), F.lit(True))
    assert max(r.score for r in toxicity.score(docs, nothing).collect()) < 0.01


def test_words_with_similar_hashes_are_told_apart(spark):
    names = np.array([f"name{i}" for i in range(2_000_000)], object)
    top = lambda words: pd.util.hash_array(words, categorize=False) >> np.uint64(46)
    alike = names[top(names) == top(np.array(["badword"], object))[0]][0]
    rng = random.Random(6)
    rows = [(i, " ".join([f"w{rng.randrange(50)}" for _ in range(30)] + ["badword"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    models = [toxicity.train(docs.repartition(n), labels, F.col("doc_id") % 4 != 0) for n in (1, 7)]
    insult, ordinary, other = models[0].score(pa.array(["w1 badword w2", f"w1 {alike} w2", "w1 unknown w2"]))
    assert insult > 0.5 > ordinary and abs(ordinary - other) < 1e-9
    assert np.array_equal(models[0].alone, models[1].alone)  # however the texts are split


def test_pairs_of_listed_words_are_not_dealt_out_twice():
    hashes = {w: toxicity.word_hashes(pa.array([w]))[0][0] for w in "abx"}
    table = np.sort(np.array([hashes["a"], hashes["b"]]))
    a, b = np.searchsorted(table, [hashes["a"], hashes["b"]])
    batch = pa.RecordBatch.from_pydict({"text": ["a b a b", "x b", None, "", "B x", "A b"], "toxic": pa.array([1, 0, 1, 0, 0, 0], pa.int32())})
    rows = lambda run: sorted(tuple(r.values()) for part in run(iter([batch])) for r in part.to_pylist())
    assert rows(toxicity._pair_counts(table)) == sorted([(a, b, 1, 1), (b, a, 0, 1)])
    assert rows(toxicity._neighbours(table)) == [(b, hashes["x"].view(np.int64))]
    assert rows(toxicity._neighbours(table[:0])) == []


def test_texts_marked_toxic_are_left_out(spark):
    none = np.zeros(0, np.uint64)
    model = toxicity.Model(none, np.zeros(1), np.zeros(1), none, np.zeros(1), np.array([np.log(0.4 / 0.6), 0, 0, 0]))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert 0.3 < toxicity.score(docs, model).first().score < 0.5 and toxicity.reject_toxic(docs, model).isEmpty()
