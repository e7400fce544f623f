"""Properties of the index that hold for any input."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tonkm.config import IndexConfig
from tonkm.operators import facts as FX
from tonkm.plans import index as IX
from tonkm.sources.tables import freight_extract

COLS = ["month", "corridor", "rate", "trips", "kg", "log_change", "factor", "residual", "z"]


def history(facts):
    return IX.build_index(FX.corridor_rows(facts), IndexConfig()).history().select(*COLS).toPandas()


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    facts = freight_extract(spark, sf001)
    shuffled = facts.repartition(7).orderBy(F.rand(11))
    assert_same_rows(history(shuffled), history(facts), rel=1e-12, abs_=1e-12)


def test_scaling_one_months_prices_leaves_residuals(spark, sf001):
    facts = freight_extract(spark, sf001)
    month = 202601
    scaled = facts.withColumn("paid", F.when(F.col("month") == month, F.col("paid") * 1.37)
                              .otherwise(F.col("paid")))
    a, b = history(facts), history(scaled)
    assert set(a.corridor) == set(b.corridor)  # membership holds
    a, b = a.sort_values(["month", "corridor"]), b.sort_values(["month", "corridor"])
    diff = (a.residual.fillna(0).values - b.residual.fillna(0).values)
    assert abs(diff).max() < 1e-9
    moved = b[b.month == month].factor.dropna().values - a[a.month == month].factor.dropna().values
    assert abs(moved - math.log(1.37)).max() < 1e-9
