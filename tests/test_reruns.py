"""Jobs that meet their own earlier output, late rows, empty input and tables of many files."""

from __future__ import annotations

import glob
from datetime import date

import pytest
from pyspark.sql import functions as F

from tonkm.catalog import ingest as I
from tonkm.catalog import revisions as R
from tonkm.config import IngestConfig
from tonkm.functions.cells import parse_long
from tonkm.operators.facts import corridor_labels, match_corridors, with_corridor
from tonkm.plans.bulletin import bulletin_job
from tonkm.plans.cycle import monthly_cycle
from tonkm.sources import tables as T
from tonkm.sources.extracts import import_extract_files, read_extracts, write_extracts
from tonkm.streaming.ingest import streaming_ingest

LOW = IngestConfig(min_rows=5)


def copy_tables(spark, source, target, parts):
    for name in ("workbook_rows", "workbook_files", "freight_extract"):
        T.read_table(spark, source, name).repartition(parts if name == "workbook_rows" else 1).write.parquet(T.table_path(target, name))
    return target


def test_the_stream_reads_a_table_of_one_file_or_many(spark, sf0001, scratch):
    many = copy_tables(spark, sf0001, f"{scratch}/many", 3)
    rows = [sorted(r.row_id for r in I.streaming_ingest(spark, d, f"{scratch}/out{i}", LOW).collect()) for i, d in enumerate((sf0001, many))]
    assert rows[0] == rows[1] and rows[0]


def test_a_second_ingest_into_the_same_folder_writes_nothing(spark, sf0001, scratch):
    first = {r.month for r in I.monthly_ingest(spark, sf0001, scratch, LOW).collect() if r.status == "written"}
    files = sorted(glob.glob(f"{scratch}/**/*.parquet", recursive=True))
    assert first and first.isdisjoint(r.month for r in I.monthly_ingest(spark, sf0001, scratch, LOW).collect())
    assert sorted(glob.glob(f"{scratch}/**/*.parquet", recursive=True)) == files


def test_late_rows_reach_a_month_that_was_published_and_stored(spark, sf0001, scratch):
    files, rows, stored = (T.read_table(spark, sf0001, n) for n in ("workbook_files", "workbook_rows", "freight_extract"))
    early = F.col("row_id") % 2 == 0
    rows.where(early).write.parquet(f"{scratch}/in")
    before = streaming_ingest(spark, f"{scratch}/in", files, stored, f"{scratch}/out", LOW).count()
    published = read_extracts(spark, f"{scratch}/out/extracts").checkpoint()
    rows.where(~early).write.mode("append").parquet(f"{scratch}/in")
    after = streaming_ingest(spark, f"{scratch}/in", files, stored.unionByName(published), f"{scratch}/out", LOW).count()
    whole = streaming_ingest(spark, f"{scratch}/in", files, stored, f"{scratch}/once", LOW).count()
    assert 0 < before < after == whole


def test_a_cycle_counts_a_month_once_after_it_was_stored(spark, sf0001, scratch):
    files, rows, stored = (T.read_table(spark, sf0001, n) for n in ("workbook_files", "workbook_rows", "freight_extract"))
    run = lambda history: monthly_cycle(spark, files, rows, history, scratch, date(2031, 1, 1), ingest_cfg=LOW).collect()
    first = run(stored)
    document = lambda: sorted(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/index/month=*/part-*"))
    bodies = document()
    assert run(stored.unionByName(read_extracts(spark, f"{scratch}/extracts").checkpoint())) == first
    assert document() == bodies
    assert monthly_cycle(spark, files.limit(0), rows, stored.limit(0), f"{scratch}/none").collect() == []


def test_a_bulletin_job_returns_only_the_month_it_wrote(spark, sf0001, scratch):
    docs = T.index_documents(spark, sf0001)
    older = docs.where("file_name < 'indice_202608.json'")
    months = [[r.month for r in bulletin_job(d, scratch, date(2031, 1, 1)).collect()] for d in (older, docs, docs.limit(0))]
    assert months == [["2026-07"], ["2026-08"], []]


def test_whole_numbers_may_have_a_fraction(spark):
    cells = ["12.0", "0.0", " 7 ", "1.2e1", "12.5", "-3.00", "x", "NA", None, "9" * 30,
             "5.9999999999", "0.0000000001", "120e-1", "125e-1", ".0", "-1.50e1", "1e99", "1e-99999999999"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    assert [r.v for r in rows.select("i", parse_long("c").alias("v")).orderBy("i").collect()] == [
        12, 0, 7, 12, None, -3, None, None, None, None, None, None, 12, None, 0, -15, None, None]


def test_names_with_an_arrow_give_one_corridor(spark):
    # Made-up places.
    rows = spark.createDataFrame([("B → C", "A", 1), ("C", "A → B", 2), ("C", "A → B", None)], "dest_name string, origin_name string, trips long")
    labels = corridor_labels(with_corridor(rows))
    assert [tuple(r) for r in labels.collect()] == [("A → B → C", "A", "B → C", 3, 3)]
    assert [tuple(r) for r in match_corridors(labels, "→ b").collect()] == [("A → B → C", 3, 3)]


def test_many_tasks_write_few_files_a_month(spark, sf0001, scratch):
    facts = T.freight_extract(spark, sf0001)
    write_extracts(facts.repartition(40), scratch)
    assert len(glob.glob(f"{scratch}/month=*/*.parquet")) == facts.select("month").distinct().count()


def test_archives_under_raw_headers_are_imported(spark, scratch):
    # Made-up rows.
    spark.createDataFrame([(203101, 5, "x")], "MES int, KILOGRAMOS long, OTRA string").write.parquet(f"{scratch}/a")
    spark.createDataFrame([(203102, 5.5)], "MES int, KILOGRAMOS double").write.parquet(f"{scratch}/b")
    spark.createDataFrame([(1,)], "otra int").write.parquet(f"{scratch}/c")
    spark.createDataFrame([(203103, 1.0)], "month int, kg double").write.parquet(f"{scratch}/d")
    got = import_extract_files(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/out")
    assert sorted((r.month, r.kg, r.trips) for r in got.collect()) == [(203101, 5.0, None), (203102, 5.5, None)]
    for bad in ([f"{scratch}/c"], [f"{scratch}/d"], []):
        with pytest.raises((ValueError, RuntimeError)):
            import_extract_files(spark, bad, f"{scratch}/out")


def test_each_code_gets_its_commonest_name(spark, scratch):
    rows = [(203101, 1, "B", 2, "X"), (203101, 1, "A", 2, None), (203102, 2, "Y", 1, None), (203102, None, "Z", 3, None), (203102, 1, "B", 1, "A")]
    T.conform_extract(spark.createDataFrame(rows, "month int, origin_code long, origin_name string, dest_code long, dest_name string")) \
        .write.parquet(T.table_path(scratch, "freight_extract"))
    got = R.standard_places(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.month, r.origin_name, r.dest_name or "") for r in got) == [
        (203101, "A", "X"), (203101, "A", "X"), (203102, "A", "A"), (203102, "X", "A"), (203102, "Z", "")]


def test_revisions_and_breakdown_add_up(spark, sf001):
    for r in R.source_revisions(spark, sf001).collect():
        assert r.stored_rows - r.removed == r.source_rows - r.added and r.changed == (r.removed + r.added > 0)
    parts = R.change_breakdown(spark, sf001).collect()
    assert parts and all(abs(r.load_effect + r.price_effect - r.log_change) < 1e-12 for r in parts if r.load_effect is not None)
    revisions = R.index_revisions(spark, sf001)
    assert revisions.count() == revisions.select("file_name", "corridor").distinct().count() > 0
    calibrated = R.alert_calibration(spark, sf001).orderBy("one_in").collect()
    assert all(r.alerts * r.one_in <= r.scores for r in calibrated)
    assert [r.threshold for r in calibrated] == sorted(r.threshold for r in calibrated)
