"""Reading numbers out of workbook cell text.

Cells arrive as text exactly as the workbook holds them. A cell is *blank*
when it is null, empty or only spaces, or one of the missing-value markers
``NA`` and ``N/A``. A non-blank cell is *numeric* when, trimmed, it is a plain
decimal number: optional sign, digits with an optional ``.`` fraction and an
optional exponent. Thousands separators and decimal commas (``12.500,5``) are
not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text read as a missing value, as a spreadsheet reader would.
MISSING_MARKERS = ("NA", "N/A")

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
WHOLE_PATTERN = r"^[+-]?\d+$"
NUMBER_PARTS = r"^[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$"   # digits before and after the point, power of ten


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(cell: Column | str) -> Column:
    """True for null, empty, all-space and marker cells; never null."""
    t = F.trim(_col(cell))
    return F.coalesce(t.isNull() | (t == "") | t.isin(*MISSING_MARKERS), F.lit(True))


def is_decimal(cell: Column | str) -> Column:
    """True when the trimmed cell is a plain decimal number; never null."""
    return F.coalesce(F.trim(_col(cell)).rlike(DECIMAL_PATTERN), F.lit(False))


def is_bad_number(cell: Column | str) -> Column:
    """A non-blank cell that is not a number."""
    return ~is_blank(cell) & ~is_decimal(cell)


def parse_double(cell: Column | str) -> Column:
    """The cell's value as a double, or null when blank or not a number."""
    t = F.trim(_col(cell))
    return F.when(is_decimal(cell), t.try_cast("double"))


def parse_long(cell: Column | str) -> Column:
    """The cell's value as a long when it is a whole number, else null; ``12.0`` and ``1.2e1`` are 12.

    Whether a number is whole is read off its digits, so no fraction is too small to count.
    """
    t = F.trim(_col(cell))
    whole, fraction, power = (F.regexp_extract(t, NUMBER_PARTS, i) for i in (1, 2, 3))
    digits = F.concat(whole, fraction)
    told = F.rtrim(digits, F.lit("0"))
    places = F.length(fraction) - F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))
    no_fraction = (told == "") | (F.length(digits) - F.length(told) >= places)
    return F.when(F.coalesce(t.rlike(WHOLE_PATTERN), F.lit(False)), t.try_cast("long")) \
        .when(is_decimal(t) & no_fraction, t.try_cast("decimal(38,0)").try_cast("long"))


def is_negative(cell: Column | str) -> Column:
    """A numeric cell whose value is below zero; never null."""
    return F.coalesce(parse_double(cell) < 0, F.lit(False))
