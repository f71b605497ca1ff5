"""Archives, repetition, licenses, personal data and benchmark passages on small rows made up here."""

import hashlib
import re

from kinlog.llm import decontaminate, licenses, pii, repetition, warc


def _words(first, n):
    return " ".join(f"w{first + i}" for i in range(n))


def test_archives_store_equal_payloads_once(spark, tmp_path):
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(5, "http://a/ b", long), (3, None, long), (9, "http://c", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    warc.write_archives(warc.resolve(df), f"{tmp_path}/warc")
    records = warc.read_archives(spark, f"{tmp_path}/warc")
    rows = {r.page_id: r for r in records.collect()}
    assert {i for i, r in rows.items() if r.record_type == "revisit"} == {5, 9}
    assert rows[5].refers_to == rows[9].refers_to == 3 and rows[5].payload is None
    restored = {r.page_id: bytes(r.payload) for r in warc.restore_payloads(records).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert restored[page] == payload and rows[page].payload_bytes == len(payload)
        assert rows[page].payload_digest == hashlib.sha256(payload).hexdigest()


def test_repetition(spark):
    texts = [None, "", _words(0, 60), "\n".join([_words(0, 12)] * 6), _words(0, 50) + "\n" + _words(100, 5) + "\n" + _words(100, 5)]
    df = repetition.repetition(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    rows = {r.doc_id: r for r in df.withColumn("ok", repetition.within_limits()).collect()}
    assert rows[0].n_words == rows[1].n_words == 0
    assert (rows[2].n_words, rows[2].n_repeat_words, rows[2].n_dup_lines, rows[2].ok) == (60, 0, 0, True)
    assert (rows[3].n_repeat_words, rows[3].n_dup_lines, rows[3].ok) == (72, 5, False)
    assert (rows[4].n_repeat_words, rows[4].n_dup_lines, rows[4].ok) == (10, 1, True)


def test_licenses(spark):
    texts = [None, "", "Released Under the MIT -- License. cc\tby-nc", "SPDX-License-Identifier: MIT", "a license plate", "licensed under CC BY-NC-SA 4.0"]
    rows = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [(x.label, x.a, x.b) for x in sorted(rows[2].phrases, key=lambda x: x.a)] == [("mit", 1, 5), ("cc-by-nc", 5, 8)]
    assert [x.label for x in rows[3].findings] == ["mit"]
    assert not rows[0].findings and not rows[1].phrases and not rows[4].findings
    assert [x.label for x in rows[5].findings] == ["cc-by-nc-sa-4.0"]  # not also the license named inside it


def _notices(pattern):
    """Every way to fill the alternatives of a rule's pattern, without its optional parts."""
    pattern = re.sub(r"\(\?<?!\[\^ \]\)", "", pattern)
    while "?:" in pattern:
        inner = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
        if not inner[2] and "|" in inner[1]:
            return [n for x in inner[1].split("|") for n in _notices(pattern[: inner.start()] + x + pattern[inner.end() :])]
        pattern = pattern[: inner.start()] + ("" if inner[2] else inner[1]) + pattern[inner.end() :]
    return [pattern]


def test_every_license_name_passes_its_keyword(spark):
    notices = [(label, n) for rank, label, _, _, pattern in licenses.RULES if rank in (1, 4) for n in _notices(pattern)]
    assert {"sil open font license 1 1", "spdx license identifier expat", "x11 license"} & {n for _, n in notices}
    texts = [(i, n) for i, (_, n) in enumerate(notices)]
    rows = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    missed = [notices[r.doc_id] for r in rows if notices[r.doc_id][0] not in {x.label for x in r.findings}]
    assert len(rows) == len(notices) and not missed


def test_standard_headers_and_license_texts(spark):
    gnu = "under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    use = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    binary = " provided that: 1. Redistributions in binary form must reproduce the above copyright notice."
    endorse = " The names may not be used to endorse or promote products derived from this software."
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        gnu.format("", 3): "gpl-3", gnu.format("Lesser ", "2.1"): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "gpl-2",
        grant: "mit", "Permission is hereby granted, free of charge": "mit",
        grant + ", and to permit persons to whom it is furnished to do so.\nTHE SOFTWARE IS PROVIDED": "mit-0",
        use: "bsd", use + binary: "bsd-2-clause", use + binary + endorse: "bsd-3-clause",
        use + binary + " All advertising materials mentioning features or use of it" + endorse: "bsd-4-clause",
        f"{use}{binary} {use}{binary}{endorse}": "bsd-2-clause,bsd-3-clause",
        isc + ", provided that the above copyright notice": "isc", isc + ". THE SOFTWARE IS PROVIDED": "0bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0", "redistribution of wealth": "",
    }
    rows = licenses.find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    found = {r.doc_id: ",".join(sorted({x.label for x in r.findings})) for r in rows}
    assert found == dict(enumerate(texts.values()))


def test_every_license_sentence_passes_both_gates(spark):
    plain = [(label, n) for rank, label, _, _, pattern in licenses.RULES if rank == 5 and not re.search(r"\(\?=|\[0-9\]\{|\[cs\]", pattern)
             for n in _notices(re.sub(r"\(\?!(?:[^()]|\([^()]*\))*\)", "", pattern).replace(" ?", " "))]
    texts = [(i, n) for i, (_, n) in enumerate(plain)]
    rows = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert len(plain) > 60 and not [plain[r.doc_id] for r in rows if plain[r.doc_id][0] not in {x.label for x in r.findings}]


def test_personal_data_rules():
    # Invented addresses and numbers.
    text = "x a.b@mail.example.org, a@b 10.0.0.1 300.1.1.1 4111 1111 1111 1111 and +49 (30) 1234-567"
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in pii.rule_spans(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.1"), ("phone", "+49 (30) 1234-567")]
    assert [text[a:b] for k, a, b in pii.rule_spans("n 4111-1111-1111-1111.") for text in ["n 4111-1111-1111-1111."]] == ["4111-1111-1111-1111"]


def test_tagger_learns_and_redaction_keeps_columns(spark):
    # Invented mail addresses.
    docs = spark.createDataFrame([(i, f"please write to user{i}@mail.example.org soon", "en") for i in range(400)] + [(999, None, None)], "doc_id long, text string, lang string")
    tagger = pii.learn(docs)
    assert pii.tagged_spans(["now write to someone@mail.example.org today"], tagger) == [[(0, 13, 37)]]
    rows = {r.doc_id: r for r in pii.redact(docs, tagger).collect()}
    assert rows[7].text == "please write to <EMAIL> soon" and rows[7].lang == "en" and rows[999].text is None
    assert pii.learn(docs.where("doc_id = 999")) is None


def test_personal_data_report(spark, tmp_path):
    # Invented addresses and numbers.
    text = "a@mail.example.org 10.0.0.1 b@mail.example.org"
    spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pii.personal_data_report(spark, str(tmp_path)).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (2, 1, 0, 0)
    assert rows[1].base_sha256 == hashlib.sha256(b"email:0:18,email:28:46,ip:19:27").hexdigest()
    assert rows[2].spans == rows[3].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_passages(spark):
    item = _words(0, 30)
    near = item.replace("w15 ", "changed ").upper()
    docs = spark.createDataFrame([(1, f"{_words(100, 40)} {item}, {_words(200, 9)}"), (2, near), (3, _words(0, 15)), (4, None), (5, ""), (2, near)], "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_passages(docs, items).collect()}
    assert {*found} == {(1, 8)} and found[1, 8].start == 40 and found[1, 8].similarity == 1.0
    assert sorted(r.doc_id for r in decontaminate.without_passages(docs, items).collect()) == [2, 2, 3, 4, 5]
