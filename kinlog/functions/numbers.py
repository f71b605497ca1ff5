"""Numbers read from text and printed back as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinlog.functions.text import strip_ws

# A plain decimal or scientific number; rejects 'nan', 'inf', '22,5', '20d'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_number(text: Column) -> Column:
    """The stripped text as a finite double, else NULL."""
    s = strip_ws(text)
    v = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def exact_decimal(col: Column, precision: int = 24, scale: int = 8) -> Column:
    """A double as an exact decimal of its shortest text form."""
    return col.try_cast(f"decimal({precision},{scale})")


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Half-up rounding of a decimal expression, returned as DECIMAL(10, digits)."""
    return F.round(col, digits).cast(f"decimal(10,{digits})")


def plain_decimal_text(col: Column) -> Column:
    """A number printed in full, without trailing zeros or point (36.60 -> '36.6', 68.0 -> '68')."""
    s = col.cast("decimal(38,12)").cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")

