"""Column expressions used across operators. All are JVM built-ins, so they stay inside codegen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lit_or_col(value) -> Column:
    """A column as given, or a literal for a plain Python value."""
    return value if isinstance(value, Column) else F.lit(value)


def any_of(columns) -> Column:
    """OR over boolean columns, never NULL: a NULL operand counts as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in columns])


def any_null(names) -> Column:
    """True when any of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


def measure_value(df: DataFrame, name: str) -> Column:
    """A measure with NaN turned into NULL, so sums skip it as they skip NULL.

    Only floating-point columns can hold NaN; decimals and integers pass through unchanged.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(F.col(name), F.lit(None).cast(dtype))
    return F.col(name)


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(delta: Column, base: Column) -> Column:
    """``delta / base`` as a double, NULL when the base is 0 (the divisor keeps its sign)."""
    return F.try_divide(as_double(delta), as_double(base))


TIE_MARGIN = 1e-12
"""Relative margin within which a value counts as equal to its threshold.

Sums of the same rows in another order can differ in the last bits (2.314 + 2.608 + 2.608 is
7.53 or 7.530000000000001), and a move of exactly the threshold, such as 20.000%, must not flag
in one run and not in the next. The margin is far below any meaningful change.
"""


def above(value: Column, threshold) -> Column:
    """``value > threshold`` beyond float rounding noise (see :data:`TIE_MARGIN`)."""
    t = lit_or_col(threshold)
    return value > t + F.abs(t) * F.lit(TIE_MARGIN)


RANK_DECIMALS = 9
"""Decimal places a score keeps when ranked: scores equal but for float rounding noise tie, and
the tie falls to the name, whatever order their rows were added in."""


def rank_score(c: Column) -> Column:
    """``c`` rounded to :data:`RANK_DECIMALS` places, for ordering only."""
    return F.round(c, RANK_DECIMALS)


def exceeds(value: Column, threshold) -> Column:
    """``|value| > threshold``, strictly and beyond rounding noise; a NULL value compares as false."""
    return F.coalesce(above(F.abs(value), threshold), F.lit(False))


def decoded(c: Column) -> Column:
    """Percent-decoding of a path segment (``MIDDLE%20EAST`` becomes ``MIDDLE EAST``).

    ``url_decode`` would also turn ``+`` into a space, which a path segment does not mean, so
    ``+`` is protected first.
    """
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def valid_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date; NULL unless it is exactly that form and a real day."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)
