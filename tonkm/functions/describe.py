"""Spanish wording of the bulletin's moves, from rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonkm.functions.numbers import whole_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def describe_move(pct: Column | str, stable_pct: float = 3.0) -> Column:
    """``estable`` under ``stable_pct`` in absolute value, else ``subió N%`` / ``bajó N%``.

    N is the absolute value rounded half-even to a whole number. Null gives null.
    """
    x = _col(pct)
    n = whole_text(F.abs(x))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(x) < stable_pct, F.lit("estable"))
        .when(x > 0, F.concat(F.lit("subió "), n, F.lit("%")))
        .otherwise(F.concat(F.lit("bajó "), n, F.lit("%")))
    )


def describe_vs_market(residual_pct: Column | str, stable_pct: float = 3.0) -> Column:
    """``igual que el promedio`` under ``stable_pct``, else ``N% más/menos que el promedio``."""
    v = _col(residual_pct)
    n = whole_text(F.abs(v))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.abs(v) < stable_pct, F.lit("igual que el promedio"))
        .when(v > 0, F.concat(n, F.lit("% más que el promedio")))
        .otherwise(F.concat(n, F.lit("% menos que el promedio")))
    )
