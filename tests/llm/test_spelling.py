import random
import re
import zlib
from collections import Counter

from kinlog.llm import spelling
from kinlog.llm.suffix_index import SuffixIndex


def one_apart(a, b):
    """Whether one letter put in, left out or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (len(b) - len(a) == 1 and a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def expected_words(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def expected_forms(words):
    near = {w: [(-m, v) for v, m in words.items() if one_apart(w, v)] for w in words}
    form = {w: min(x)[1] if x and -min(x)[0] >= 5 * words[w] else None for w, x in near.items()}
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_index_finds_every_error_before_the_exact_end():
    pick = random.Random(3)
    words = sorted({"".join(pick.choice("abß") for _ in range(pick.randint(2, 7))) for _ in range(300)})
    asked = words[::3] + ["x", "aaaaaaaaaaaa"]
    exact = [len(w) // 2 for w in asked]
    import numpy as np

    word, near = SuffixIndex(words).one_error(asked, np.array(exact))
    got = {(asked[i], words[j]) for i, j in zip(word, near)}
    reach = lambda a, b, e: one_apart(a[: len(a) - e], b[: len(b) - e]) and a[len(a) - e :] == b[len(b) - e :]
    assert got == {(a, b) for a, e in zip(asked, exact) for b in words if len(b) >= e and reach(a, b, e)}


def test_variants_equal_comparing_all_words(spark):
    pick = random.Random(5)
    stems = ["".join(pick.choice("aeionrst") for _ in range(pick.randint(5, 9))) for _ in range(40)]
    rows = []
    for i in range(120):
        text = []
        for _ in range(200):
            word = stems[int(len(stems) * pick.random() ** 3)]
            if pick.random() < 0.3:
                at = pick.randrange(len(word))
                word = word[:at] + pick.choice(["", "e", "é", word[at] * 2]) + word[at + 1 :]
            text.append(word.title() if pick.random() < 0.2 else word)
        rows.append((i, " ".join(text), "en"))
    rows += [(None, rows[0][1], None), (500, None, "en"), (501, "", "en"), (502, "x" * 50_000, "en"), (3, rows[3][1], "en"), (503, "ÄPFEL äpfel × 12 naïveté " * 9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n string")
    words = spelling.vocabulary(df)
    expected = expected_words([r[:2] for r in rows])
    assert {r["word"]: r["n"] for r in words.collect()} == expected
    got = spelling.spelling_variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected_forms(expected), key=str)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdef": 5, "abcdeg": 25, "abcdxg": 125, "abcyxg": 625, "zzzzzz": 9}
    got = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long"))
    assert {r["word"]: r["root"] for r in got.collect()} == {**dict.fromkeys(counts, "abcyxg"), "zzzzzz": "zzzzzz"}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.vocabulary(df)).count() == 0
