"""Vector expressions on array<double> columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column | str, b: Column | str) -> Column:
    """a.b / (|a| |b|); 0 when either vector is all zeros."""
    return F.coalesce(F.try_divide(dot(a, b), norm(a) * norm(b)), F.lit(0.0))


def gaussian_noise_vector(key: Column | str, dim: int, sd: float, seed: str = "42") -> Column:
    """A reproducible N(0, sd^2) vector per key (Box-Muller over two hash draws per element)."""
    k = _c(key).cast("string")

    def element(i: Column) -> Column:
        base = F.concat(k, F.lit(":"), i.cast("string"))
        u1 = F.greatest(unit_hash(F.concat(base, F.lit(":a")), seed), F.lit(1e-12))
        u2 = unit_hash(F.concat(base, F.lit(":b")), seed)
        return F.lit(sd) * F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), element)
