"""Personal data in texts: mail and network addresses, card and phone numbers.

Fixed rules find well-formed ones. A sequence tagger learns from their surroundings and adds those that
are written in another way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.llm.sequence_tagger import Tagger, char_classes
from kinlog.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place of the kind in KINDS, start, end

_WINDOW = 64  # characters; neighbours share half of them
_AROUND = 16  # characters of context on either side of a digit or @

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile("[0-9]+")
_REST_OF_IP = re.compile(r"(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRACE = re.compile("[0-9@]+")


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if k % 2 else d) for k, d in enumerate(reversed(digits))) % 10 == 0


def rule_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Well-formed personal data, by kind and start; leftmost matches that don't overlap within a kind.

    * email: letters, digits and ``._%+-``, then ``@``, then a name with a dot
    * ip: four numbers of at most 255 with dots between
    * card: 16 to 19 digits, single blanks or hyphens between, with a valid check digit
    * phone: ``+``, then 8 to 15 digits, with blanks, dots, hyphens and brackets between

    Without ``check_digit``, card numbers may have any last digit.
    """
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:  # from each @ outwards, so that long runs of letters are read once
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (name := _DOMAIN.match(text, at + 1)):
            end = name.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    runs, end = list(_DIGITS.finditer(text)), 0
    if not runs:
        return spans
    for run in runs:
        if run.start() >= end and (rest := _REST_OF_IP.match(text, run.end())):
            end = rest.end()
            if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in text[run.start() : end].split(".")):
                spans.append((1, run.start(), end))
    first = runs[0].start()
    for found in _CARD.finditer(text, first):
        digits = re.sub("[ -]", "", found[0])
        if 16 <= len(digits) <= 19 and (not check_digit or _luhn(digits)):
            spans.append((2, *found.span()))
    for found in _PHONE.finditer(text, max(first - 1, 0)):
        if 8 <= sum(map(len, _DIGITS.findall(found[0]))) <= 15:
            spans.append((3, *found.span()))
    return spans


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around all digits and @: every kind of personal data holds one, so none lies elsewhere."""
    regions: list[tuple[int, int]] = []
    for found in _TRACE.finditer(text):
        start, end = max(0, found.start() - _AROUND), min(len(text), found.end() + _AROUND)
        if regions and start <= regions[-1][1]:
            regions[-1] = regions[-1][0], end
        else:
            regions.append((start, end))
    return regions


def _windows(size: int) -> range:
    """Starts of overlapping windows over so many characters."""
    return range(0, max(1, size - _WINDOW // 2), _WINDOW // 2)


def _pad(classes: np.ndarray) -> np.ndarray:
    return np.pad(classes[:_WINDOW], (0, max(0, _WINDOW - len(classes))), constant_values=3)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.

    Windows are decoded on their own. Where two overlap, a character gets its tag from the window in which
    it is farther from the edge; spans are then read over the whole region.
    """
    places, x = [], []
    for i, text in enumerate(texts):
        for start, end in _regions(text):
            classes = char_classes(text[start:end])
            for at in _windows(end - start):
                places.append((i, start, end, at))
                x.append(_pad(classes[at:]))
    spans: list[list[Span]] = [[] for _ in texts]
    if not x:
        return spans
    decoded = np.concatenate([tagger.decode(np.array(x[k : k + 1024])) for k in range(0, len(x), 1024)])
    quarter, tags = _WINDOW // 4, np.zeros(0, np.int64)
    for k, (i, start, end, at) in enumerate(places):
        if at == 0:
            tags = np.zeros(end - start, np.int64)
        begin = at + quarter if at else 0
        tags[begin : at + _WINDOW] = decoded[k][begin - at : end - start - at]
        if k + 1 == len(places) or places[k + 1][3] == 0:  # the region is complete
            kind = (tags + 1) // 2  # odd tags begin a span, even ones go on with it
            edges = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1))
            for a, b in zip(edges, [*edges[1:], len(tags)]):
                if kind[a]:
                    spans[i].append((int(kind[a]) - 1, start + int(a), start + int(b)))
    return spans


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span has what every address or number of its kind has, however it is written."""
    digits = "".join(_DIGITS.findall(text))
    if KINDS[kind] == "email":
        return "@" in text.strip("@")
    if KINDS[kind] == "ip":
        return len(numbers := _DIGITS.findall(text)) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 16 <= len(digits) <= 19 and _luhn(digits) if KINDS[kind] == "card" else 8 <= len(digits) <= 15


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text the spans of the rules, and these with the tagger's that overlap none of them, both in order."""
    both = []
    for text, more in zip(texts, tagged_spans(texts, tagger) if tagger else [[]] * len(texts)):
        base = rule_spans(text)
        free = [s for s in more if _plausible(s[0], text[s[1] : s[2]]) and not any(s[1] < e and b < s[2] for _, b, e in base)] if more else []
        both.append((base, sorted(base + free)))
    return both


def learn(docs: DataFrame, documents: int = 1000, windows: int = 1500) -> Tagger | None:
    """Train a tagger on windows of at most so many documents with digits or @, picked by a hash of their id.

    The rules label the windows. In half of those with a phone number, the number loses its ``+``, which
    teaches the tagger numbers that the rules miss. A document gives at most 50 stretches of text. Check digits can't be learned and are left to the end, so
    they don't matter here. Without any labelled span there is no tagger.
    """
    ids = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                for start, end in _regions(text or "")[:50]:
                    part = text[start:end]
                    if start % 2:
                        part = re.sub(r"\+(?=[0-9])", "\0", part)
                    rows += [part[at : at + _WINDOW] for at in _windows(len(part))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["part"])

    # Of fixed length and number, so the driver can hold them.
    parts = docs.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(cut, "part string")
    parts = [r.part for r in parts.distinct().orderBy(F.xxhash64("part"), "part").limit(windows).collect()]
    x, y = np.full((len(parts), _WINDOW), 3), np.zeros((len(parts), _WINDOW), np.int64)
    for i, part in enumerate(parts):
        shown = np.array([c != "\0" for c in part])
        tags = np.zeros(len(part), np.int64)
        for kind, start, end in rule_spans(part.replace("\0", "+"), check_digit=False):
            start += part[start] == "\0"
            tags[start:end] = 2 * kind + 2
            tags[start] -= 1
        x[i, : shown.sum()], y[i, : shown.sum()] = char_classes(part)[shown], tags[shown]
    return Tagger(2 * len(KINDS) + 1).fit(x, y) if y.any() else None


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row: the rules' spans, and these with the tagger's.

    Each is an array of (kind, start, end), by kind and start, in code points of the whole text. A null or
    empty text has none. Rows with one ``doc_id`` are read each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = all_spans([t or "" for t in part.column("text").to_pylist()], shared.value)
                columns = [pa.array([[(KINDS[k], a, b) for k, a, b in row[i]] for row in found], kind) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {spans}, spans {spans}")


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Put ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` for personal data in ``text``; other columns stay.

    Where spans of two kinds overlap, all their characters go, and the first kind is named.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def clean(text: str, spans: list[Span]) -> str:
        out, end = [], 0
        for kind, a, b in sorted(spans, key=lambda s: (s[1], s[0])):
            if a >= end:
                out += [text[end:a], f"<{KINDS[kind].upper()}>"]
            end = max(end, b)
        return "".join([*out, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                at, texts = part.schema.get_field_index("text"), part.column("text").to_pylist()
                found = all_spans([t or "" for t in texts], shared.value)
                cleaned = pa.array([t and clean(t, s) for t, (_, s) in zip(texts, found)], pa.string())
                yield part.set_column(at, "text", cleaned)

    return docs.mapInArrow(run, docs.schema)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the rules find, and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return personal_data(docs, learn(docs)).select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
