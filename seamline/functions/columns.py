"""Column expressions shared by the jobs.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or", "instant", "business_date", "utc_date", "blank_to_null", "lenient_decimal",
    "lenient_int", "strict_decimal", "strict_date", "strict_int", "strict_bool", "text_bool",
    "parse_date", "parse_dotted_date", "path_segment", "file_stem", "to_cents", "from_cents",
    "int_div", "round_ratio_cents", "safe_div", "shrink", "gamma_quantile", "null_safe_key",
    "surrogate_key",
]

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
#: Twice the product of two such factors, and a third beside it, fit a bigint.
SMALL_FACTOR = 10**9


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c) -> Column:
    """ISO-8601 text with an offset or 'Z' (any number of fraction digits) as an instant."""
    return F.try_to_timestamp(col_or(c))


def business_date(ts, offset_hours: int = 3) -> Column:
    """Calendar date of an instant on a fixed-offset wall clock (Moscow is UTC+3).

    Epoch arithmetic keeps the result independent of the session time zone.
    """
    micros = F.unix_micros(col_or(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts) -> Column:
    return business_date(ts, 0)


def blank_to_null(c) -> Column:
    c = col_or(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def lenient_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Text to decimal; empty or unparsable text gives NULL."""
    return F.trim(col_or(c)).try_cast(f"decimal({precision},{scale})")


def lenient_int(c) -> Column:
    """Integer text, also '3.0' or a quoted number; anything else gives NULL."""
    return F.trim(col_or(c)).try_cast("decimal(38,6)").try_cast("int")


def _strict(raw: Column, parsed: Column, type_name: str, what: str) -> Column:
    """``parsed`` where the text is non-empty; a non-empty value that fails to parse
    raises, so bad input stops the job instead of silently becoming NULL."""
    return (F.when(raw.isNull(), F.lit(None).cast(type_name))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"uncastable {what} value: "), raw)).cast(type_name))
            .otherwise(parsed))


def strict_decimal(c, precision: int = 18, scale: int = 4) -> Column:
    raw = blank_to_null(col_or(c))
    type_name = f"decimal({precision},{scale})"
    return _strict(raw, F.trim(raw).try_cast(type_name), type_name, "decimal")


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt``; NULL when it does not parse."""
    return F.try_to_timestamp(F.trim(col_or(c)), F.lit(fmt)).cast("date")


def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    raw = blank_to_null(col_or(c))
    return _strict(raw, parse_date(raw, fmt), "date", "date")


def strict_int(c) -> Column:
    raw = blank_to_null(col_or(c))
    return _strict(raw, F.trim(raw).try_cast("int"), "int", "integer")


def text_bool(c) -> Column:
    """'true'/'false' in any case to boolean, anything else NULL."""
    low = F.lower(F.trim(col_or(c)))
    return (F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def strict_bool(c) -> Column:
    raw = blank_to_null(col_or(c))
    return _strict(raw, text_bool(raw), "boolean", "boolean")


def parse_dotted_date(c) -> Column:
    """Settlement dates: dd.MM.yyyy, also unpadded d.M.yyyy."""
    return F.coalesce(parse_date(c, "dd.MM.yyyy"), parse_date(c, "d.M.yyyy"))


def path_segment(path, from_end: int) -> Column:
    """The n-th '/' segment counted from the end (1 = the file name)."""
    return F.element_at(F.split(col_or(path), "/"), -from_end)


def file_stem(path) -> Column:
    """File name without its extension."""
    return F.regexp_replace(path_segment(path, 1), r"\.[^.]*$", "")


def to_cents(c) -> Column:
    """Money as whole cents. Money has up to 18 digits, so they fit a bigint, which is far faster than a wide decimal."""
    return (col_or(c).cast("decimal(18,2)") * F.lit(100)).cast("bigint")


def from_cents(c) -> Column:
    return (col_or(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def int_div(a, b) -> Column:
    """Integral division (truncating), exact on decimals of scale 0."""
    return F.call_function("div", col_or(a), col_or(b))


def round_ratio_cents(amount_cents, numer, denom) -> Column:
    """round(amount * numer / denom) in whole cents, halves away from zero, exactly.

    sign(a*n) * ((2*|a*n| + d) div (2*d)) for d > 0. Only integer arithmetic is
    used, so no intermediate rounding can move a half-cent tie. Factors whose
    product might not fit a bigint are multiplied as decimals.
    """
    factors = [col_or(c).cast("bigint") for c in (amount_cents, numer, denom)]

    def ratio(type_name):
        a, n, d = (f.cast(type_name) for f in factors)
        magnitude = int_div(F.abs(a * n) * 2 + d, d * 2).cast("bigint")
        return F.when(a * n < 0, -magnitude).otherwise(magnitude)

    small = reduce(and_, (f.between(-SMALL_FACTOR, SMALL_FACTOR) for f in factors))
    return F.when(small, ratio("bigint")).otherwise(ratio("decimal(38,0)"))


def safe_div(n, d) -> Column:
    """n / d, NULL when d is 0 or NULL."""
    return F.try_divide(col_or(n), col_or(d))


def shrink(n, t, a, p) -> Column:
    """Gamma-Poisson posterior mean (n + a) / (t + a / p); NULL when p is 0 or NULL."""
    p = col_or(p)
    a = a if isinstance(a, Column) else F.lit(float(a))
    return (F.when(p.isNull() | (p == 0), F.lit(None).cast("double"))
            .otherwise(F.try_divide(col_or(n) + a, col_or(t) + a / p)))


def gamma_quantile(shape, rate, z: float) -> Column:
    """Wilson-Hilferty approximation of a gamma(shape, rate) quantile at standard-normal z."""
    shape = col_or(shape)
    rate = col_or(rate)
    ninth = F.try_divide(F.lit(1.0), F.lit(9.0) * shape)
    inner = F.lit(1.0) - ninth + F.lit(z) * F.sqrt(ninth)
    clipped = F.when(inner < 0, F.lit(0.0)).otherwise(inner)
    return (F.when(rate.isNull() | shape.isNull(), F.lit(None).cast("double"))
            .otherwise(F.try_divide(shape * F.pow(clipped, 3), rate)))


def null_safe_key(*cols, sep: str = "|") -> Column:
    """Key values as text joined by ``sep``; NULL parts become empty text, dates ISO."""
    return F.concat_ws(sep, *[F.coalesce(col_or(c).cast("string"), F.lit("")) for c in cols])


def surrogate_key(*cols) -> Column:
    """Stable md5 key over the parts, with a sentinel for NULL parts."""
    return F.md5(F.concat_ws("-", *[F.coalesce(col_or(c).cast("string"), F.lit("_null_")) for c in cols]))
