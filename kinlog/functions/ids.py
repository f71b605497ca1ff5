"""Deterministic, name-based identifiers computed inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace for URLs (6ba7b811-9dad-11d1-80b4-00c04fd430c8), without dashes.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def uuid5_url(name: Column) -> Column:
    """UUID version 5 of ``name`` in the URL namespace, as lower-case text."""
    h = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 8).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def sha1_prefix(text: Column, n: int = 12) -> Column:
    """First ``n`` hex digits of SHA-1 of the UTF-8 text."""
    return F.substring(F.sha1(F.encode(text, "UTF-8")), 1, n)


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(F.encode(text, "UTF-8"), 256)
