"""The command-line jobs, run in the test's own session."""

from __future__ import annotations

import glob

from tonkm.__main__ import main


def test_ingest_reports_and_fails_when_a_month_fails(spark, sf001, scratch, capsys):
    code = main(["ingest", sf001, scratch, "--min-rows", "5"])
    out = capsys.readouterr().out
    assert code == 1
    assert "written" in out and "failed" in out
    assert glob.glob(f"{scratch}/extracts/month=*/*.parquet")


def test_bulletin_prints_the_newest_bulletin(spark, sf001, scratch, capsys):
    assert main(["bulletin", sf001, scratch, "--date", "2026-09-03"]) == 0
    out = capsys.readouterr().out
    assert out.startswith("# ") and "*Generado el 2026-09-03." in out
    assert glob.glob(f"{scratch}/bulletins/latest/part-*")
