"""The monthly cycle and the bulletin job write what they return."""

from __future__ import annotations

import glob
import json
from datetime import date

from tonkm.catalog import bulletin as B
from tonkm.config import IngestConfig
from tonkm.operators import facts as FX
from tonkm.plans import index as IX
from tonkm.plans.cycle import monthly_cycle
from tonkm.sources.extracts import read_extracts
from tonkm.sources import tables as T


def test_bulletin_job_writes_per_month_and_latest(spark, sf001, scratch):
    got = B.bulletin_job(spark, sf001, date(2026, 9, 3), out_dir=scratch).collect()
    assert [r.month for r in got] == ["2026-08"]
    expected = [r.text for r in B.bulletin_text(spark, sf001, date(2026, 9, 3)).collect()
                if r.file_name == "indice_202608.json"]
    assert got[0].text == expected[0]
    latest = open(glob.glob(f"{scratch}/latest/part-*")[0], encoding="utf-8").read()
    assert latest.rstrip("\n") == expected[0]
    assert glob.glob(f"{scratch}/by_month/month=2026-08/part-*")


def test_monthly_cycle_ingests_indexes_and_publishes(spark, sf001, scratch):
    files, rows, stored = (T.workbook_files(spark, sf001), T.workbook_rows(spark, sf001),
                           T.freight_extract(spark, sf001))
    # A low minimum so that some pending month is written and enters the index.
    out = monthly_cycle(spark, files, rows, stored, scratch, date(2027, 1, 8),
                        ingest_cfg=IngestConfig(min_rows=5)).collect()
    assert len(out) == 1
    written = sorted({int(p.split("month=")[1].split("/")[0])
                      for p in glob.glob(f"{scratch}/extracts/month=*/*.parquet")})
    assert written, "the cycle should write new extract months"
    doc_path = glob.glob(f"{scratch}/index/month=*/part-*")[0]
    doc = json.loads(open(doc_path, encoding="utf-8").read())
    assert out[0].month == doc["mes_analizado"]
    facts = stored.unionByName(read_extracts(spark, f"{scratch}/extracts"))
    last = IX.build_index(FX.corridor_rows(facts)).last_period().first().period
    assert doc["mes_analizado"].replace("-", "") == str(last)
    assert out[0].text.startswith("# ")
    assert f"{doc['meses_disponibles']} meses de datos" in out[0].text
