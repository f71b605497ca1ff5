"""License notices in texts, found by ordered signature rules.

A text's words are brought into one form, in which each rule is a regular expression. A rule runs only where
its keyword occurs, and no rule runs in a text without any trace of a license. A finding inside another one
of a rule at least as important is dropped. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLIT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that count wherever they stand, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Licenses: label, keyword that every match of the name holds, and the name as a pattern over lower-case words.
_NAMES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit", "x11", "x11"),
    ("mit-0", "mit", "mit (?:no attribution|0)"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version| v)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version| v)? 2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("boost-1", "boost", "boost(?: software)?(?: license)?(?: version)? 1 0"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("python-2", "python", "python(?: software foundation)?(?: license)?(?: version)? 2(?: 0)?"),
    ("python-2", "psf", "psf(?: license)?(?: version)? 2(?: 0)?"),
    ("eupl-1.2", "eupl", "eupl(?: version| v)? 1 2"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl(?: version)? 1 1"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)? 1 1"),
    ("odbl-1", "odbl", "odbl(?: version| v)? 1 0"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cddl-1", "cddl", "cddl(?: version)? 1(?: 0)?"),
]
_NAMES += [
    (f"{short}-{version}", keyword, f"{name}(?: license)?(?: version| v)? {version.replace('.', ' ')}(?: 0)?(?: only| or later)?")
    for short, long, versions in [
        ("gpl", "general public", ("1", "2", "3")),
        ("lgpl", "(?:lesser|library) general public", ("2", "2.1", "3")),
        ("agpl", "affero general public", ("1", "3")),
        ("mpl", "mozilla public", ("1", "1.1", "2")),
        ("epl", "eclipse public", ("1", "2")),
    ]
    for keyword, name in [(short, short), (long.split(")")[-1].strip(), f"(?:gnu )?{long}")]
    for version in versions
]
_NAMES += [
    (f"cc-{terms}-{version}", keyword, f"{keyword} {words} {version.replace('.', ' ')}(?: international| unported)?")
    for terms, words in [
        ("by", "(?:by|attribution)"),
        ("by-sa", "(?:by sa|attribution sharealike)"),
        ("by-nd", "(?:by nd|attribution noderivatives)"),
        ("by-nc", "(?:by nc|attribution noncommercial)"),
        ("by-nc-sa", "(?:by nc sa|attribution noncommercial sharealike)"),
        ("by-nc-nd", "(?:by nc nd|attribution noncommercial noderivatives)"),
    ]
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    for keyword in ("cc", "creative commons")
]

# Ways to name a license, the most telling first: importance, confidence and pattern around the name.
_FORMS = [
    (4, 1.0, "spdx license identifier {}"),
    (3, 1.0, "(?:licensed|released|distributed|published|available|provided) under(?: the)?(?: terms of)?(?: the)? {}(?: license)?"),
    (2, 0.9, "(?:under|see)(?: the)? {} license"),
    (1, 0.7, "{} license"),
]

#: Rules in order: importance, label, keyword, confidence, pattern.
RULES = [(rank, label, keyword, sure, f"(?<![^ ]){form.format(name)}(?![^ ])") for rank, sure, form in _FORMS for label, keyword, name in _NAMES]

_GRANT = "permission is hereby granted free of charge"
_COPY = "(?: to any person obtaining a copy(?: of this software(?: and associated documentation files)?)?)?"
_FORMS_OF_USE = "redistribution and use in source and binary forms"
_ANY_PURPOSE = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"


def _before(opening: str, words: int, later: str) -> str:
    """``opening``, if ``later`` follows within so many words and before the next text that opens alike."""
    return f"(?=(?: (?!{opening} )[^ ]+){{0,{words}}} {later}(?![^ ]))"


# Standard headers and telling sentences: label, keyword, pattern. Of texts that open alike, the first that fits counts.
_SENTENCES = [
    ("mit-0", _GRANT, _GRANT + _COPY + _before(_GRANT, 70, "furnished to do so the software is provided")),
    ("mit", _GRANT, _GRANT + _COPY),
    ("ncsa", _GRANT, f"{_GRANT} to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("boost-1", _GRANT, f"{_GRANT} to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", _GRANT, f"{_GRANT} to any person obtaining a copy of the font software"),
    ("unicode", _GRANT, f"{_GRANT} to any person obtaining a copy of(?: the unicode)? data files"),
    ("apache-1.1", _FORMS_OF_USE, _FORMS_OF_USE + _before(_FORMS_OF_USE, 200, "software developed by the apache software foundation")),
    ("openssl", _FORMS_OF_USE, _FORMS_OF_USE + _before(_FORMS_OF_USE, 200, "software developed by the openssl project")),
    ("bsd-4-clause", _FORMS_OF_USE, _FORMS_OF_USE + _before(_FORMS_OF_USE, 150, "advertising materials mentioning features or use")),
    ("bsd-3-clause", _FORMS_OF_USE, _FORMS_OF_USE + _before(_FORMS_OF_USE, 150, "to endorse or promote products derived from this software")),
    ("bsd-2-clause", _FORMS_OF_USE, _FORMS_OF_USE + _before(_FORMS_OF_USE, 80, "redistributions in binary form must reproduce")),
    ("bsd", _FORMS_OF_USE, _FORMS_OF_USE),
    ("0bsd", "permission to use copy", f"{_ANY_PURPOSE} the software is provided"),
    ("isc", "permission to use copy", f"{_ANY_PURPOSE}(?: provided that the above copyright notice)?(?! the software is provided)"),
    ("postgresql", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "do what the fuck you want to(?: public license)?"),
    ("beerware", "whatever you want", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("cc0-1", "waived all copyright", "waived all copyright and related or neighboring rights"),
    ("cc0-1", "publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    ("artistic-2", "free software package", "this license establishes the terms under which a given free software package may be copied"),
    ("python-2", "python software foundation", "this license agreement is between the python software foundation"),
    ("apache-2", "apache org licenses", "apache org licenses license 2 0(?: txt| html)?"),
    ("apache-2", "except in compliance", "you may not use this file except in compliance with the license(?= you may obtain a copy of the license at(?: https?)?(?: www)? apache org licenses license 2 0)"),
    ("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla public license", "subject to the mozilla public license version 1 1"),
    ("epl-1", "eclipse public license", "under the terms of the eclipse public license v(?:ersion )?1 0"),
    ("epl-2", "eclipse public license", "under the terms of the eclipse public license(?: v| version|) ?2 0"),
    ("cddl-1", "common development and distribution license", "subject to the terms of the common development and distribution license(?: version 1 0)?"),
    ("eupl-1.2", "european union public licen", "european union public licen[cs]e(?: eupl)? v(?:ersion)? ?1 2"),
    ("odbl-1", "open database license", "made available under the open database license"),
    ("ms-pl", "accept this license", "if you use the software you accept this license"),
    ("mit", "opensource org licenses mit", "opensource org licenses mit(?: license)?(?: php| html)?"),
    ("bsd-2-clause", "opensource org licenses bsd", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses bsd", "opensource org licenses bsd 3 clause"),
]
_SENTENCES += [
    (f"{short}-{version}", f"gnu {name} license", f"gnu {name} license {words}{version.replace('.', ' ')}{after}")
    for short, name, versions in [
        ("gpl", "general public", ("1", "2", "3")),
        ("lgpl", "library general public", ("2",)),
        ("lgpl", "lesser general public", ("2", "2.1", "3")),
        ("agpl", "affero general public", ("3",)),
    ]
    for version in versions
    for words, after in [
        ("as published by the free software foundation(?: inc)?(?: either)? version ", "(?! [0-9](?![^ ]))(?: of the license)?(?: or at your option any later version)?"),
        ("version ", " as published by the free software foundation"),
        ("version ", " (?:[0-9]{1,2} )?(?:february|june|november) (?:1989|1991|1999|2007)"),
    ]
]
_SENTENCES += [
    (f"cc-{terms}-{version}", "creativecommons org licenses", f"creativecommons org licenses {terms.replace('-', ' ')} {version.replace('.', ' ')}")
    for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
]
RULES += [(5, label, keyword, 1.0, f"(?<![^ ]){pattern}(?![^ ])") for label, keyword, pattern in _SENTENCES]

# What a text must hold for any rule or phrase to match it, whatever separates the words.
_TRACE = (
    r"(?i)licen[cs]|under[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]|" + "|".join(words.replace(" ", _SPLIT) for words in (
        "cc by nc", "hereby granted", "redistribution and use", "altered source", "granted to anyone", "unencumbered",
        "the fuck", "whatever you want", "good not evil", "waived all copyright", "publicdomain zero"))
)


def _rules(rows: list[tuple]) -> Column:
    """The rules as an array of structs."""
    values = [F.struct(F.lit(r).alias("rank"), F.lit(n).alias("label"), F.lit(k).alias("keyword"), F.lit(float(s)).alias("sure"), F.lit(p).alias("pattern")) for r, n, k, s, p in rows]
    return F.array(*values)


def _places(rules: str) -> Column:
    """Findings of all ``rules`` in ``plain``: rank, label, confidence, first word and the word after the last.

    ``plain`` has one space between words, so the spaces before a finding count the words before it.
    """
    spaces = lambda x: f"(length({x}) - length(replace({x}, ' ', '')))"
    one = f"""aggregate(
        zip_with(regexp_extract_all(plain, r.pattern, 0), split(plain, r.pattern, -1), (hit, before) -> struct(hit, before)),
        struct(0 as at, cast(array() as array<struct<rank: int, label: string, sure: double, a: int, b: int>>) as found),
        (s, x) -> if(x.hit is null, s, struct(
            s.at + {spaces('x.before')} + {spaces('x.hit')} as at,
            array_append(s.found, struct(r.rank, r.label, r.sure, s.at + {spaces('x.before')} as a, s.at + {spaces('x.before')} + {spaces('x.hit')} + 1 as b)) as found)),
        s -> s.found)"""
    return F.expr(f"flatten(transform(filter({rules}, r -> contains(plain, r.keyword)), r -> {one}))")


def find_licenses(docs: DataFrame) -> DataFrame:
    """License findings in every row's whole text; a null text counts as empty.

    * ``n_words``: runs of letters and digits
    * ``phrases``: places of the fixed phrases; ``findings``: what the rules found, without what lies
      inside a finding of a rule at least as important (of equal intervals, the first rule's stays)

    Each is an array of (rank, label, sure, a, b): importance, label, confidence, first word, word after the
    last. Both are empty for a text without any. Rows with one ``doc_id`` are scanned each on its own.
    """
    text = F.coalesce("text", F.lit(""))
    phrases = [(0, label, phrase, 0.9, f"(?<![^ ]){phrase}(?![^ ])") for phrase, label in PHRASES.items()]
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.when(text.rlike(_TRACE), F.trim(F.regexp_replace(lower, _SPLIT, " "))).otherwise("")
    counted = docs.select("doc_id", F.regexp_count(text, F.lit(_SPLIT.replace("[", "[^", 1))).cast("long").alias("n_words"), plain.alias("plain"))
    scanned = counted.withColumns({"rules": _rules(RULES), "fixed": _rules(phrases)})
    scanned = scanned.select("doc_id", "n_words", F.when(F.col("plain") != "", _places("fixed")).alias("phrases"), F.when(F.col("plain") != "", _places("rules")).alias("all"))
    inside = "y.a <= x.a and x.b <= y.b and y.rank >= x.rank and (y.b - y.a > x.b - x.a or y.rank > x.rank or j < i)"
    kept = F.expr(f"filter(all, (x, i) -> not exists(transform(all, (y, j) -> {inside}), z -> z))")
    return scanned.select("doc_id", "n_words", F.coalesce("phrases", F.array()).alias("phrases"), F.coalesce(kept, F.array()).alias("findings"))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words, phrases and license labels of every document."""
    found = find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in columns)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.a").cast("long").alias("first_word"), F.array_max("phrases.a").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "findings").alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.sure", "findings.sure")), F.lit(0.0)).alias("score"),
    )
