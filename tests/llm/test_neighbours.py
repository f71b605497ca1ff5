import math

import numpy as np
import pytest

from kinlog.llm import neighbours

SCHEMA = "vec_id long, vector array<float>, label string"


def brute(x, ids, asked, k):
    out = {}
    for i in asked:
        d = np.sqrt(((x.astype(float) - x[ids == i][0].astype(float)) ** 2).sum(axis=1))
        out[int(i)] = [(int(j), float(s)) for s, j in sorted(zip(d, ids)) if j != i][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


def test_recall_against_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LIST", 200)
    monkeypatch.setattr(neighbours, "_PART", 300)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 24))
    x = (centres[random.integers(0, 12, 4000)] + random.normal(size=(4000, 24))).astype(np.float32)
    x[:900] = x[0]  # one vector that many rows share
    ids = np.arange(4000)
    df = spark.createDataFrame([(int(i), v.tolist(), "a") for i, v in zip(ids, x)], SCHEMA).repartition(5)
    got = found(neighbours.nearest_vectors(df, df.where("vec_id % 50 = 0")))
    expected = brute(x, ids, range(0, 4000, 50), 10)
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    assert got[0] == [(i, 0.0) for i in range(1, 11)]  # ties go to the smaller ids
    same = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in got)
    assert same >= 0.95 * 10 * len(got)
    exact = {q: dict(brute(x, ids, [q], 4000)[q]) for q in (50, 1000, 3950)}
    assert all(s == pytest.approx(exact[q][i], abs=1e-12) for q in exact for i, s in got[q])


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], None), (1, [0.0, 0.0], "a"), (2, None, "a"), (3, [math.nan, 1.0], "a"), (4, [math.inf, 1.0], "a"),
            (5, [None, 1.0], "a"), (6, [3.0, 0.0], "a"), (7, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (8, [1.0], "a"), (9, [], "a"), (100, None, "a"), (200, [0.0, 0.0], "a")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest_vectors(df, df.where("vec_id % 100 = 0"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 7, 0.0), (0, 2, 6, 2.0)]
    assert neighbours.nearest_vectors(df.limit(0), df).count() == 0
    assert neighbours.nearest_vectors(df.where("vec_id in (1, 2)"), df).count() == 0


def test_query_with_few_vectors_around_it_looks_further(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LIST", 20)
    random = np.random.default_rng(2)
    x = np.concatenate([random.normal(size=(400, 4)), 1000 + random.normal(size=(3, 4))])
    df = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], SCHEMA)
    got = found(neighbours.nearest_vectors(df, df.where("vec_id = 402")))
    assert [i for i, _ in got[402]] == [i for i, _ in brute(x.astype(np.float32), np.arange(403), [402], 10)[402]]
