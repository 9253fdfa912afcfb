"""Scalar column helpers built only from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.schemas import DEC_SQL


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def epoch_ms_to_ts(col: Column) -> Column:
    """Epoch milliseconds (UTC) to a timestamp."""
    return F.timestamp_millis(col.cast("long"))


def epoch_s_to_ts(col: Column) -> Column:
    """Epoch seconds (UTC) to a timestamp."""
    return F.timestamp_seconds(col.cast("long"))


def ts_to_epoch_ms(col: Column) -> Column:
    """Timestamp to epoch milliseconds at whole-second precision."""
    return F.unix_seconds(col) * F.lit(1000)


def iso_utc(col: Column) -> Column:
    """Format a timestamp as ISO-8601 UTC text ending in Z, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_day(col: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def whole_json(col: Column, item: str) -> Column:
    """The JSON value of type ``item`` that makes up the whole text; null for anything else.

    Parsing stops at the end of the first value, so the text is read twice: as the only element of
    an array and as the only field of an object.  Text after the value, closing brackets included, breaks
    one of the two.
    """
    items = F.from_json(F.concat(F.lit("["), col, F.lit("]")), f"array<{item}>")
    field = F.from_json(F.concat(F.lit('{"value":'), col, F.lit("}")), f"struct<value:{item}>")
    return F.when((F.size(items) == 1) & field["value"].isNotNull(), F.get(items, F.lit(0)))


def is_json(col: Column) -> Column:
    """Whether the whole text is one JSON value, ``null`` included."""
    return whole_json(col, "string").isNotNull() | F.coalesce(col.rlike(r"^[ \t\r\n]*null[ \t\r\n]*$"), F.lit(False))


def exact_product(a: Column, b: Column) -> Column:
    """Product of two decimal(24,8) values with all 16 decimals.

    Both fit decimal(18,8) unless they reach ten billion; only then are decimals lost.
    """
    exact = a.try_cast("decimal(18,8)") * b.try_cast("decimal(18,8)")
    return F.coalesce(exact.cast("decimal(38,16)"), (a * b).try_cast("decimal(38,16)"))


def slash_time(col: Column) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm:ss``."""
    return F.date_format(col, "yyyy/MM/dd HH:mm:ss")


def parse_time(col: Column) -> Column:
    """Parse a time given either as epoch ms (integer) or ISO-8601 UTC text."""
    text = col.cast("string")
    as_ms = F.when(text.rlike(r"^-?[0-9]+$"), F.timestamp_millis(text.try_cast("long")))
    as_iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]X"))
    return F.coalesce(as_ms, as_iso)


def to_dec(col: Column) -> Column:
    """Exact conversion to decimal(24,8); null when the text is not a number."""
    return col.try_cast(DEC_SQL)


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed and the key values.

    It is a hash of the keys, so it is stable under any repartitioning or
    retry, unlike ``rand()`` whose draws follow row order within a partition.
    """
    parts = [F.lit(str(seed))] + [k.cast("string") for k in keys]
    h = F.xxhash64(*parts)
    # Keep 53 bits so the quotient is exact in a double.
    bits = F.shiftrightunsigned(h, 11)
    return bits.cast("double") / F.lit(float(1 << 53))
