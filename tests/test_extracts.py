"""Extract tables: the month-partitioned round trip and files with differing types."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tonkm.sources import extracts as E
from tonkm.sources import tables as T


def test_round_trip_keeps_rows_order_and_types(spark, odd, scratch):
    facts = T.freight_extract(spark, odd)
    E.write_extracts(facts, f"{scratch}/x")
    back = E.read_extracts(spark, f"{scratch}/x")
    assert back.schema == facts.schema
    assert_same_rows(back.toPandas(), facts.toPandas())


def test_overwrite_replaces_only_the_months_written(spark, sf0001, scratch):
    facts = T.freight_extract(spark, sf0001)
    path = f"{scratch}/x"
    E.write_extracts(facts, path)
    one = facts.where("month = 202601").limit(3)
    E.write_extracts(one, path)
    back = E.read_extracts(spark, path)
    assert back.where("month = 202601").count() == 3
    assert back.where("month <> 202601").count() == facts.where("month <> 202601").count()


def test_files_with_differing_types_are_cast_and_unioned(spark, sf0001, scratch):
    facts = T.freight_extract(spark, sf0001)
    a = facts.where("month = 202601").withColumn("kg", F.col("kg").cast("long")).drop("return_kg")
    b = facts.where("month = 202602")
    a.coalesce(1).write.parquet(f"{scratch}/fletes_202601.parquet")
    b.coalesce(1).write.parquet(f"{scratch}/fletes_202602.parquet")
    paths = sorted(glob.glob(f"{scratch}/fletes_*.parquet"))
    got = E.read_extract_files(spark, paths)
    assert got.schema == facts.schema
    assert got.count() == a.count() + b.count()
    assert got.where("month = 202601").where(F.col("return_kg").isNotNull()).count() == 0
    with pytest.raises(RuntimeError):
        E.read_extract_files(spark, [])


def test_sizes_come_from_the_listing(spark, sf0001, scratch):
    facts = T.freight_extract(spark, sf0001)
    E.write_extracts(facts, f"{scratch}/x")
    sizes = {r.month: r for r in E.extract_sizes(spark, f"{scratch}/x").collect()}
    months = {r.month for r in facts.select("month").distinct().collect()}
    assert set(sizes) == months
    assert all(r.files >= 1 and r.bytes > 0 for r in sizes.values())
