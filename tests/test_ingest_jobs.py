"""The ingest jobs end to end: writing valid months, reruns, and the stream's restart."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.plans.ingest import IngestFailed, monthly_ingest
from tonkm.sources import tables as T
from tonkm.sources import workbooks as WB
from tonkm.sources.extracts import read_extracts
from tonkm.streaming.ingest import streaming_ingest

# A low minimum so that the small table folders have months that pass every check.
LOW = IngestConfig(min_rows=5)


def inputs(spark, tables_dir):
    return (T.workbook_files(spark, tables_dir), T.workbook_rows(spark, tables_dir),
            T.freight_extract(spark, tables_dir))


def test_monthly_ingest_writes_valid_months_then_raises(spark, sf001, scratch):
    files, rows, stored = inputs(spark, sf001)
    out = f"{scratch}/extracts"
    with pytest.raises(IngestFailed) as err:
        monthly_ingest(files, rows, stored, out, LOW)
    report = {r.month: r for r in err.value.report.collect()}
    written = sorted(m for m, r in report.items() if r.status == "written")
    assert written, "some month should pass with a low minimum"
    assert report[202403].failed_check == "min_rows"  # the empty workbook
    assert report[202405].failed_check == "required_columns"  # a renamed header
    stored_months = {r.month for r in stored.select("month").distinct().collect()}
    assert not stored_months & set(report)  # months already extracted are skipped

    back = read_extracts(spark, out)
    assert back.columns == list(T.EXTRACT_COLUMNS)
    got = {r.month: r["count"] for r in back.groupBy("month").count().collect()}
    assert sorted(got) == written
    for m in written:
        assert got[m] == report[m].rows

    # A rerun that sees the written months as done writes nothing new.
    before = sorted(glob.glob(f"{out}/**/*.parquet", recursive=True))
    with pytest.raises(IngestFailed) as again:
        monthly_ingest(files, rows, stored.unionByName(back), out, LOW)
    assert {r.month for r in again.value.report.collect()}.isdisjoint(written)
    assert sorted(glob.glob(f"{out}/**/*.parquet", recursive=True)) == before


def test_streaming_ingest_resumes_without_loss_or_repeats(spark, sf001, scratch):
    files, rows, stored = inputs(spark, sf001)
    parts = f"{scratch}/parts"
    rows.repartition(4, "row_id").write.parquet(parts)
    part_files = sorted(glob.glob(f"{parts}/part-*.parquet"))
    assert len(part_files) >= 2
    source = f"{scratch}/arriving"
    os.makedirs(source)

    # First run sees only the first files, as if the stream stopped there.
    half = len(part_files) // 2
    for p in part_files[:half]:
        shutil.copy(p, source)
    out = f"{scratch}/stream"
    streaming_ingest(spark, source, files, stored, out, LOW, max_files_per_trigger=1).count()
    for p in part_files[half:]:
        shutil.copy(p, source)
    resumed = streaming_ingest(spark, source, files, stored, out, LOW, max_files_per_trigger=1)

    # One run over everything, from a fresh checkpoint.
    once = streaming_ingest(spark, source, files, stored, f"{scratch}/once", LOW)

    a = sorted(tuple(r) for r in resumed.collect())
    b = sorted(tuple(r) for r in once.collect())
    assert a == b and len(a) > 0
    assert resumed.select("row_id").distinct().count() == len(a)

    # The stream yields exactly the typed rows of the months the batch ingest writes.
    stats_rows = WB.typed_rows(WB.decode_rows(rows, WB.header_positions(WB.accepted_files(files))))
    batch_out = f"{scratch}/batch"
    with pytest.raises(IngestFailed) as err:
        monthly_ingest(files, rows, stored, batch_out, LOW)
    written = [r.month for r in err.value.report.collect() if r.status == "written"]
    expected = stats_rows.where(F.col("file_month").isin(written)).drop("file_month")
    assert sorted(tuple(r) for r in expected.collect()) == a
    published = read_extracts(spark, f"{out}/extracts")
    assert published.count() == len(a)
