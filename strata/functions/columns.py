"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, exactly four digits, dash, two digits, dash, two digits.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Year-month-day with one- or two-digit month and day, optionally followed by a
# time after a space or 'T' (the forms a lenient date cast accepts).
LENIENT_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(col_of(c))


def strict_date(raw: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` strictly: wrong shape or an impossible day gives null."""
    raw = col_of(raw)
    return F.when(raw.rlike(STRICT_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def lenient_date(raw: Column | str) -> Column:
    """Parse a date the forgiving way profiling needs.

    Surrounding white space is ignored, month and day may have one digit, and a
    time may follow after a space or 'T'. Impossible dates and other text give null.
    """
    text = F.regexp_replace(col_of(raw), r"^\s+|\s+$", "")
    year = F.regexp_extract(text, LENIENT_DATE_PATTERN, 1)
    month = F.regexp_extract(text, LENIENT_DATE_PATTERN, 2)
    day = F.regexp_extract(text, LENIENT_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(LENIENT_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def md5_key(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the columns joined by ``sep``.

    A null part counts as empty text, so every key keeps all its separators.
    """
    return F.md5(F.concat_ws(sep, *[F.coalesce(col_of(c), F.lit("")) for c in cols]))


def is_finite(c: Column | str) -> Column:
    c = col_of(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# Doubles from here on no longer tell neighbouring cents apart.
EXACT_BELOW = 9e13


def has_cents(c: Column | str) -> Column:
    """Whether an amount is a number small enough to be known to the cent."""
    c = col_of(c)
    return is_finite(c) & (F.abs(c) < EXACT_BELOW)


def cents(c: Column | str) -> Column:
    """A money amount as whole cents (null for null and for amounts without exact cents)."""
    c = col_of(c)
    return F.when(has_cents(c), F.round(c * 100).cast("long"))


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero, exactly.

    Both operands are integral; the rounding is done in integer arithmetic, so
    no binary floating-point error can move a half the wrong way.
    """
    factor = 10**scale
    n = num.cast("long") * F.lit(factor).cast("long")
    d = den.cast("long")
    a = F.abs(n) * 2 + F.abs(d)
    b = F.nullif(F.abs(d) * 2, F.lit(0).cast("long"))
    mag = F.call_function("div", a, b)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * mag / F.lit(factor))


def special_sum(c: Column) -> Column:
    """Aggregate: sum of the amounts without exact cents (huge, infinite, NaN); null when none."""
    return F.sum(F.when(~has_cents(c), c))


def cents_sum(c: Column) -> Column:
    """Aggregate: sum of whole cents as a double, exact up to 2 ** 53 and never overflowing."""
    return F.sum(cents(c).cast("double"))


def money_sum(c: Column | str) -> Column:
    """Aggregate: sum of amounts as if on exact cents; null when no amount.

    Huge, infinite and NaN amounts are added as plain doubles.
    """
    c = col_of(c)
    exact = cents_sum(c) / F.lit(100)
    special = special_sum(c)
    return F.when(special.isNotNull(), special + F.coalesce(exact, F.lit(0.0))).otherwise(exact)


def money_avg(c: Column | str) -> Column:
    """Aggregate: mean of the non-null amounts on exact cents, rounded half away."""
    c = col_of(c)
    total, count = cents_sum(c), F.count(cents(c)) * 100
    # Integer arithmetic has room for sums below 4e16 cents.
    exact = F.when(F.abs(total) < 4e16, round_ratio(total, count)).otherwise(total / count)
    return F.when(special_sum(c).isNotNull(), money_sum(c) / F.count(c)).otherwise(exact)


def round_money(c: Column | str) -> Column:
    """Round a money value to cents, halves away from zero."""
    c = col_of(c)
    return F.when(is_finite(c), F.round(c, 2)).otherwise(c)
