import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from kinlog.llm.packed_terms import count_terms
from kinlog.llm.source_divergence import source_divergence

TERM = "[^\x00-\x40\x5b-\x60\x7b-\x7f]+"


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in re.findall(TERM, text or "")]


def expected(rows, min_docs, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    share = lambda c, total, v: 1 + 10**9 * (c + 2) // (total + 2 * v)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {r[0] for r in rows}:
        docs = Counter(t for r in rows if r[0] == lang for t in {*terms(r[2])})
        kept = [t for t, n in docs.items() if n >= min_docs]
        count = {s: Counter(t for r in rows if r[:2] == (lang, s) for t in terms(r[2])) for s in {r[1] for r in rows if r[0] == lang}}
        whole = sum(count.values(), Counter())
        p = {s: {t: share(c[t], sum(c[x] for x in kept), len(kept)) for t in kept} for s, c in count.items()}
        q = {t: share(whole[t], sum(whole[x] for x in kept), len(kept)) for t in kept}
        for s in count:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in count if o != s]
            marks = [(-apart(p[s][t], q[t]), t) for t in kept if count[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def test_terms_of_every_length_are_counted():
    texts = ["Ab ab AB-abcdefgh abcdefghi", "", "x" * 5000 + " abcdefghijklmnop abcdefghijklmnopq Größe größe", "end", "start", "日本語のとても長い言葉です 日本 a\x00b", "end"] * 3
    group = np.array([0, 1, 0, 1, 1, 2, 0] * 3)
    array = pa.array(["left out"] + texts).slice(1)
    got = {(t.as_py(), int(g)): (int(n), int(d)) for t, g, n, d in zip(*count_terms(array, group))}
    times, held = Counter(), Counter()
    for text, g in zip(texts, group):
        times.update((t, g) for t in terms(text))
        held.update((t, g) for t in {*terms(text)})
    assert got == {k: (times[k], held[k]) for k in times}


def test_ranks_equal_a_count_by_hand(spark):
    pick = random.Random(2)
    words = [pick.choice("abcdéf") * pick.randint(1, 4) + pick.choice(["", "x", "Tail", "averyveryverylongending"]) for _ in range(60)]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", "", None, "ä"]), " ".join(pick.choices(words, k=pick.randint(0, 40)))) for _ in range(300)]
    rows += [("en", "silent", None), ("fr", "a", "only here"), ("fr", "b", ""), ("en", "a", "Repeat " * 50), ("en", "a", "Repeat " * 50)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = source_divergence(df, 10, 10)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 10, 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
