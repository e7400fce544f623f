"""Ingest and audit queries against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_frame
from tonkm.catalog import index as X
from tonkm.catalog import index_sql as XS
from tonkm.catalog import ingest as Q
from tonkm.catalog import ingest_sql as S

CASES = [
    (Q.discover_files, S.DISCOVER_FILES_SQL),
    (Q.pending_months, S.PENDING_MONTHS_SQL),
    (Q.decode_workbooks, S.DECODE_WORKBOOKS_SQL),
    (Q.project_contract, S.PROJECT_CONTRACT_SQL),
    (Q.check_required_columns, S.CHECK_REQUIRED_COLUMNS_SQL),
    (Q.check_min_rows, S.CHECK_MIN_ROWS_SQL),
    (Q.check_numeric, S.CHECK_NUMERIC_SQL),
    (Q.check_non_negative, S.CHECK_NON_NEGATIVE_SQL),
    (Q.check_single_month, S.CHECK_SINGLE_MONTH_SQL),
    (Q.check_label_share, S.CHECK_LABEL_SHARE_SQL),
    (Q.quality_report, S.QUALITY_REPORT_SQL),
    (Q.monthly_ingest, S.MONTHLY_INGEST_SQL),
    (Q.streaming_ingest, S.STREAMING_INGEST_SQL),
    (Q.union_months, S.UNION_MONTHS_SQL),
    (Q.write_extracts, S.WRITE_EXTRACTS_SQL),
    (Q.load_extracts, S.LOAD_EXTRACTS_SQL),
    (Q.workbook_audit, S.WORKBOOK_AUDIT_SQL),
    (Q.schema_drift, S.SCHEMA_DRIFT_SQL),
    (Q.row_count_profile, S.ROW_COUNT_PROFILE_SQL),
    (Q.extract_coverage, XS.EXTRACT_COVERAGE_SQL),
    (X.route_series, XS.ROUTE_SERIES_SQL),
    (X.route_distance_check, XS.ROUTE_DISTANCE_CHECK_SQL),
    (X.place_spellings, XS.PLACE_SPELLINGS_SQL),
    (X.corridor_distance_modes, XS.CORRIDOR_DISTANCE_MODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    got = query(spark, tables_dir).toPandas()
    expected = duck_frame(tables_dir, sql)
    assert_same_rows(got, expected)
