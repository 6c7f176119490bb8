"""Column expressions shared by the queries.

All of them are built-in Spark expressions (JVM side, inside whole-stage
codegen); none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEC52 = "decimal(5,2)"


def key(c) -> Column:
    """Text compared ignoring case and trailing blanks ('Student ' == 'student')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def is_value(c, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing blanks."""
    return key(c) == F.lit(value.rstrip(" ").lower())


def in_values(c, values) -> Column:
    """``c`` is one of ``values`` ignoring case and trailing blanks."""
    return key(c).isin([v.rstrip(" ").lower() for v in values])


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (null counts as false), as bigint."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def pct_half_up(num, den) -> Column:
    """100 * num / den for non-negative counts, rounded half up to 2 decimals.

    Decimal division keeps 18 fractional digits, so the one HALF_UP rounding
    afterwards is exact. Null when ``den`` is 0 or null.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    exact = (num.cast("decimal(20,0)") * F.lit(100)) / den.cast("decimal(20,0)")
    return F.when(den > 0, F.round(exact, 2).cast(DEC52))


def mean_half_away(total, n, scale: int = 2, dtype: str = DEC52) -> Column:
    """total / n rounded half away from zero to ``scale`` decimals, null when n is 0.

    ``total`` is a decimal (or integer) sum; Spark's decimal division keeps
    enough digits that the single HALF_UP rounding afterwards is exact for
    any realistic row count (avg() would round twice).
    """
    total = F.col(total) if isinstance(total, str) else total
    n = F.col(n) if isinstance(n, str) else n
    exact = total.cast("decimal(32,12)") / n.cast("decimal(20,0)")
    return F.when(n > 0, F.round(exact, scale).cast(dtype))


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp (fraction dropped).

    Calendar arithmetic on the wall-clock fields, so the session time zone
    (and its daylight-saving jumps) cannot change the result.
    """
    c = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def utc_instant(c) -> Column:
    """A zone-less timestamp read as UTC, as a TIMESTAMP instant (for event-time watermarks).

    Built from the wall-clock fields, so the session time zone does not
    shift it.
    """
    c = F.col(c) if isinstance(c, str) else c
    micros = epoch_seconds(c) * 1_000_000 + F.date_format(c, "SSSSSS").cast("bigint")
    return F.timestamp_micros(micros)


def whole_seconds_between(start, end) -> Column:
    """Whole epoch seconds of ``end`` minus whole epoch seconds of ``start``.

    Fractions are dropped before subtracting, so 00:00:00.9 to 00:00:01.1
    gives 1 (the convention of the platform's reports).
    """
    return (epoch_seconds(end) - epoch_seconds(start)).cast("bigint")


def certificate_code(cert_id) -> Column:
    """'CERT-' + the last five digits of the id, zero-padded (7 -> CERT-00007, 1234567 -> CERT-34567)."""
    cert_id = F.col(cert_id) if isinstance(cert_id, str) else cert_id
    return F.concat(F.lit("CERT-"), F.lpad(F.pmod(cert_id, F.lit(100000)).cast("string"), 5, "0"))


def percent_text(c) -> Column:
    """A decimal score as text with one decimal and '%' (92.25 -> '92.2%', 92.35 -> '92.3%').

    The score's nearest double is rounded to one decimal, ties to even on
    its exact binary value (``format_number``); thousands separators are
    removed.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.regexp_replace(F.format_number(c.cast("double"), 1), ",", ""), F.lit("%"))


def recommendation_score(popularity) -> Column:
    """0.5 + 0.5 * p / (1 + p), rounded half up to 4 decimals (p = 3 gives 0.8750)."""
    p = F.col(popularity) if isinstance(popularity, str) else popularity
    exact = F.lit(0.5).cast("decimal(2,1)") + (F.lit(0.5).cast("decimal(2,1)") * p.cast("decimal(20,0)")) / (
        p.cast("decimal(20,0)") + F.lit(1))
    return F.round(exact, 4).cast("decimal(5,4)")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of a DDL string in its order, cast to its types."""
    cols = []
    for part in _split_ddl(ddl):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts


def all_of(preds) -> Column:
    """Conjunction of optional predicates; ``None`` entries are skipped."""
    preds = [p for p in preds if p is not None]
    return reduce(lambda a, b: a & b, preds, F.lit(True))
