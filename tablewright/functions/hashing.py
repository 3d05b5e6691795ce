"""Deterministic pseudo-random draws from keys.

``u(k)`` takes the first 8 hex digits of ``md5(k || ':' || seed)`` as an
unsigned 32-bit integer and divides by 2^32. Unlike ``rand()`` or
``randomSplit`` the draw depends only on the key, so a row lands on the same
side of a split whatever the order or partitioning of the table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(key: Column | str, seed: str = "42") -> Column:
    """A draw in [0, 1) from ``key`` (cast to text)."""
    text = F.concat(_as_col(key).cast("string"), F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def join_key(*parts: Column | str) -> Column:
    """Parts joined by '|', e.g. a composite row key for hashing."""
    return F.concat_ws("|", *[_as_col(p).cast("string") for p in parts])


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp read as wall-clock time (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                            _as_col(ts).cast("timestamp_ntz"))


def purchase_key() -> Column:
    """Row key of a purchase: user, product and recording time in epoch microseconds."""
    return join_key("user_id", "product_id", epoch_micros("recorded_at"))


def sql_unit_hash(key_sql: str, seed: str = "42") -> str:
    """The same draw written for DuckDB over a text expression."""
    return f"(('0x' || substr(md5(({key_sql}) || ':{seed}'), 1, 8))::BIGINT / 4294967296.0)"
