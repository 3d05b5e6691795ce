"""Column expressions for feature derivation and recoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_closed_bins(value: Column | str, edges: Sequence[float], labels: Sequence[str],
                      include_lowest: bool = True) -> Column:
    """Label of the right-closed bin (e_i, e_i+1] holding the value; the lowest edge is
    included when ``include_lowest``. Outside the edges, or NULL, gives NULL."""
    v = _c(value)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (v > lo) & (v <= hi)
        if i == 0 and include_lowest:
            cond = (v >= lo) & (v <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def zero_flag(value: Column | str) -> Column:
    """'Zero' for 0, 'MoreThanZero' for any other value, NULL for NULL."""
    v = _c(value)
    return F.when(v.isNull(), F.lit(None)).when(v == 0, F.lit("Zero")).otherwise(F.lit("MoreThanZero"))


def positive_log(value: Column | str) -> Column:
    """Natural log of a positive value; NULL for NULL, zero or negative input."""
    v = _c(value)
    return F.when(v > 0, F.ln(v))


def flat_rate_instalment(principal: Column | str, term: Column | str, rate: float) -> Column:
    """The variant instalment P R (1 + R)^n / (1 + R^(n - 1)) with a per-period rate R, kept
    for comparison with older feature sets; NULL when P or n is NULL or n <= 0."""
    p, n = _c(principal), _c(term)
    return F.when(p.isNotNull() & n.isNotNull() & (n > 0),
                  p * F.lit(rate) * F.pow(F.lit(1.0 + rate), n) / (F.lit(1.0) + F.pow(F.lit(rate), n - 1)))


def annuity_instalment(principal: Column | str, term: Column | str, annual_rate: float) -> Column:
    """Monthly instalment P r (1+r)^n / ((1+r)^n - 1) with r = annual_rate / 12.

    NULL when P or n is NULL or n <= 0.
    """
    p, n = _c(principal), _c(term)
    r = annual_rate / 12.0
    growth = F.pow(F.lit(1.0 + r), n)
    return F.when(p.isNotNull() & n.isNotNull() & (n > 0), p * F.lit(r) * growth / (growth - F.lit(1.0)))


def cap(value: Column | str, upper: float) -> Column:
    """Clip at ``upper``; NULL stays NULL (unlike ``least``, which would fill it)."""
    v = _c(value)
    return F.when(v > F.lit(upper), F.lit(upper).cast("double")).otherwise(v.cast("double"))


def recode(value: Column | str, mapping: dict[str, str], trim: bool = True, fold_case: bool = False) -> Column:
    """Map synonyms to canonical values; unmapped values pass through (trimmed)."""
    v = F.trim(_c(value)) if trim else _c(value)
    key = F.lower(v) if fold_case else v
    expr = None
    for src, dst in mapping.items():
        s = src.lower() if fold_case else src
        expr = F.when(key == s, F.lit(dst)) if expr is None else expr.when(key == s, F.lit(dst))
    return v if expr is None else expr.otherwise(v)


def capitalize_first(value: Column | str) -> Column:
    """Trimmed text with an upper-case first letter and the rest lower case; '' becomes NULL."""
    t = F.trim(_c(value))
    out = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2), F.length(t))))
    return F.when(t != "", out)


def title_from_name(name: Column | str) -> Column:
    """Text between the first ', ' and the next '.' of a 'Surname, Title. Given' name."""
    n = _c(name)
    pos = F.instr(n, ", ")
    after = F.when(pos > 0, F.substr(n, pos + F.lit(2), F.length(n))).otherwise(n)
    return F.substring_index(after, ".", 1)


def fold_title(title: Column | str, sex: Column | str) -> Column:
    """Merge title spellings (Mlle, Ms: Miss; Mme: Mrs) and fold rare titles by sex (Sir / Lady)."""
    t, s = _c(title), _c(sex)
    merged = F.when(t.isin("Mlle", "Ms"), F.lit("Miss")).when(t == "Mme", F.lit("Mrs")).otherwise(t)
    common = merged.isin("Mr", "Mrs", "Miss", "Master")
    return (F.when(common, merged)
            .when(F.lower(s) == "male", F.lit("Sir"))
            .when(F.lower(s) == "female", F.lit("Lady"))
            .otherwise(merged))


def apply_rules(value: Column | str, rules: Sequence[tuple[Column, Column]]) -> Column:
    """Ordered conditional overwrites where the last matching rule wins, even over a
    non-NULL value; rows no rule matches keep ``value``."""
    out = _c(value)
    for cond, result in rules:
        out = F.when(cond, result).otherwise(out)
    return out


def contains_flag(value: Column | str, pattern: str, yes: str = "Y", no: str = "N") -> Column:
    """'Y' when the text matches the regular expression, else 'N' (NULL stays NULL)."""
    v = _c(value)
    return F.when(v.isNull(), F.lit(None)).when(v.rlike(pattern), F.lit(yes)).otherwise(F.lit(no))


def prefix(value: Column | str, n: int) -> Column:
    """First ``n`` characters (an id family, ticket prefix or deck letter)."""
    return F.substring(_c(value), 1, n)
