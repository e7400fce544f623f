"""Index queries against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_frame
from tonkm.catalog import index as Q
from tonkm.catalog import index_sql as S

CASES = [
    (Q.eligible_rows, S.ELIGIBLE_ROWS_SQL),
    (Q.corridor_labels, S.CORRIDOR_LABELS_SQL),
    (Q.match_corridors, S.MATCH_CORRIDORS_SQL),
    (Q.cell_rates, S.CELL_RATES_SQL),
    (Q.cell_support, S.CELL_SUPPORT_SQL),
    (Q.rounded_densities, S.ROUNDED_DENSITIES_SQL),
    (Q.top_corridors, S.TOP_CORRIDORS_SQL),
    (Q.top_corridor_cells, S.TOP_CORRIDOR_CELLS_SQL),
    (Q.light_corridors, S.LIGHT_CORRIDORS_SQL),
    (Q.log_changes, S.LOG_CHANGES_SQL),
    (Q.volatile_corridors, S.VOLATILE_CORRIDORS_SQL),
    (Q.kept_panel, S.KEPT_PANEL_SQL),
    (Q.market_factor_query, S.MARKET_FACTOR_SQL),
    (Q.residuals, S.RESIDUALS_SQL),
    (Q.expanding_median, S.EXPANDING_MEDIAN_SQL),
    (Q.expanding_mad, S.EXPANDING_MAD_SQL),
    (Q.robust_z, S.ROBUST_Z_SQL),
    (Q.robust_z_skip, S.ROBUST_Z_SKIP_SQL),
    (Q.corridor_index_history, S.CORRIDOR_INDEX_HISTORY_SQL),
    (Q.latest_snapshot, S.LATEST_SNAPSHOT_SQL),
    (Q.corridor_status, S.CORRIDOR_STATUS_SQL),
    (Q.market_index_level, S.MARKET_INDEX_LEVEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd", "sf0001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    got = query(spark, tables_dir).toPandas()
    expected = duck_frame(tables_dir, sql)
    assert_same_rows(got, expected, rel=1e-9, abs_=1e-9)
