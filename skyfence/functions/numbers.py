"""Parsing of numbers and instants sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent, between white space.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """The double written in `c` (surrounding white space allowed), infinite if too large for one, else NULL."""
    return F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("double")


def parse_finite(c: Column) -> Column:
    """The finite double written in `c` (surrounding white space allowed), else NULL."""
    v = parse_decimal(c)
    # as one expression, so that the text is matched once however often the number is used
    return F.get(F.filter(F.array(v), lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(0))


def parse_instant(c: Column) -> Column:
    """An ISO 8601 instant (UTC unless an offset is given), else NULL."""
    t = strip_blank(c)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(t),
    )
