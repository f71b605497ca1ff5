"""Dates and times: local wall-clock from instants, and tolerant text parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinlog.functions.text import strip_ws

LOCAL_OFFSET = "+09:00"

_ISO_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
_ISO_NAIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"
_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def _offset_seconds(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def local_time(instant: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Wall-clock time at a fixed offset of a TIMESTAMP instant, as TIMESTAMP_NTZ.

    Computed from epoch microseconds, so it never passes through the session
    time zone (whose daylight-saving gaps and overlaps would shift some times).
    """
    micros = F.unix_micros(instant) + F.lit(_offset_seconds(offset) * 1_000_000)
    day_micros = 86_400_000_000
    days = F.floor(micros / F.lit(day_micros)).cast("int")
    rest = (micros - days.cast("bigint") * F.lit(day_micros)).cast("decimal(20,6)") / F.lit(1_000_000)
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest)


def minute_of(local: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to the minute without passing through any time zone."""
    return local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), local))


def timestamp_family(text: Column) -> Column:
    """Which accepted form a trimmed timestamp text has: iso-offset, iso-naive, slash or unparsed."""
    s = strip_ws(text)
    return (
        F.when(s.rlike(_ISO_OFFSET), "iso-offset")
        .when(s.rlike(_ISO_NAIVE), "iso-naive")
        .when(s.rlike(_SLASH), "slash")
        .otherwise("unparsed")
    )


def parse_local_timestamp(text: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Timestamp text as local TIMESTAMP_NTZ; offsets convert to ``offset``, naive text is local."""
    s = strip_ws(text)
    # Spark casts an offset only after seconds.
    whole = F.regexp_replace(F.regexp_replace(s, r"Z$", "+00:00"), r"([T ][0-9]{2}:[0-9]{2})([+-])", "$1:00$2")
    with_offset = local_time(whole.try_cast("timestamp"), offset)
    return (
        F.when(s.rlike(_ISO_OFFSET), with_offset)
        .when(s.rlike(_ISO_NAIVE), s.try_cast("timestamp_ntz"))
        .when(s.rlike(_SLASH), F.translate(s, "/", "-").try_cast("timestamp_ntz"))
    )


def safe_date(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from year, month and day parts, else NULL."""
    text = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"),
                       F.lpad(d.cast("string"), 2, "0"))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


# Ledger date forms, tried in this order; two-digit years are 2000-2099.
_LEDGER_FORMS = [
    ("yyyy-MM-dd", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    ("yyyy/MM/dd", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", (1, 2, 3)),
    ("MM/dd/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 1, 2)),
    ("MM/dd/yy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", (3, 1, 2)),
]


def ledger_date_parts(text: Column) -> tuple[Column, Column]:
    """(log_date, format) of a ledger Date cell: the first form giving a real date."""
    s = strip_ws(text)
    date_expr = None
    fmt_expr = None
    for name, pattern, (iy, im, id_) in _LEDGER_FORMS:
        y = F.regexp_extract(s, pattern, iy).try_cast("int")
        if name == "MM/dd/yy":
            y = y + 2000
        cand = F.when(s.rlike(pattern), safe_date(y, F.regexp_extract(s, pattern, im).try_cast("int"),
                                                  F.regexp_extract(s, pattern, id_).try_cast("int")))
        fmt = F.when(cand.isNotNull(), F.lit(name))
        date_expr = cand if date_expr is None else F.coalesce(date_expr, cand)
        fmt_expr = fmt if fmt_expr is None else F.coalesce(fmt_expr, fmt)
    return date_expr, fmt_expr


def ledger_date(text: Column) -> Column:
    return ledger_date_parts(text)[0]
