"""Helpers over semi-structured JSON text held as Spark VARIANT values."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of JSON text, NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def as_object(v: Column) -> Column:
    """The VARIANT as MAP<STRING, VARIANT> when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The VARIANT as ARRAY<VARIANT> when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null (NULL when absent)."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL"),
                      F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "BOOLEAN", F.lit(False))


def text_of(v: Column) -> Column:
    """String value of a VARIANT that is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def _number(text: str) -> tuple[str, Decimal]:
    return "number", Decimal(text)  # a bare 1 would equal true


def _not_json(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _same(a: str | None, b: str | None) -> bool:
    try:
        x, y = (json.loads(t, parse_int=_number, parse_float=_number, parse_constant=_not_json) for t in (a, b))
    except (TypeError, ValueError, ArithmeticError, RecursionError):
        return False
    return x == y


def _same_series(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([_same(x, y) for x, y in zip(a, b)], dtype=bool)


def same_value(a: Column, b: Column) -> Column:
    """Whether two texts are the same JSON value; false when either is NULL or not JSON.

    Member order, white space, escapes and the spelling of numbers don't matter. Spark compares neither
    VARIANT values nor numbers of different spelling, so this runs as a pandas UDF in Arrow batches.
    """
    return F.pandas_udf(_same_series, "boolean")(a, b)
