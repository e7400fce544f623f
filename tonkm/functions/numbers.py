"""Rounding and number formatting that match the published figures.

Published values are rounded to the nearest decimal of the double's exact
binary value, exact ties going to the even digit (0.15 → 0.1, 2.675 → 2.67,
2.5 → 2). Spark's ``round`` rounds half up on the decimal text and ``bround``
rounds the shortest decimal text, so both disagree on such values.
``format_number`` formats through ``java.text.DecimalFormat``, which rounds the
exact binary value half-even, so every helper here goes through it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_exact(x: Column | str, places: int) -> Column:
    """Round a double half-even on its exact binary value; −0.0 becomes 0.0.

    Null, NaN and infinite inputs give null.
    """
    text = F.regexp_replace(F.format_number(_col(x), places), ",", "")
    return text.try_cast("double") + F.lit(0.0)


def whole_text(x: Column | str) -> Column:
    """``x`` rounded to a whole number as plain digits, e.g. ``1234``."""
    return F.regexp_replace(F.format_number(_col(x), 0), ",", "")


def grouped_text(x: Column | str) -> Column:
    """``x`` rounded to a whole number with ``,`` between thousands, e.g. ``4,063``."""
    return F.format_number(_col(x), 0)


def format_money(x: Column | str) -> Column:
    """Pesos as ``$1,234``; null stays null."""
    return F.concat(F.lit("$"), grouped_text(x))


def format_count(n: Column | str) -> Column:
    """A count with thousands separators, e.g. ``4,063``; null stays null."""
    return grouped_text(n)


def month_text(month: Column | str) -> Column:
    """``yyyyMM`` integer month as ``yyyy-MM`` text."""
    m = _col(month).cast("string")
    return F.when(m.isNotNull(), F.concat(F.substring(m, 1, 4), F.lit("-"), F.substring(m, 5, 2)))


def month_code(period_text: Column | str) -> Column:
    """``yyyy-MM`` text as ``yyyyMM`` text."""
    return F.regexp_replace(_col(period_text), "-", "")


def sorted_median(s: Column) -> Column:
    """Median of an ascending array without nulls; null when it is empty."""
    n = F.size(s)
    lower = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n == 0, F.lit(None).cast("double")) \
        .when(n % 2 == 1, lower) \
        .otherwise((lower + upper) / 2)
