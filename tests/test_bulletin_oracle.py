"""Bulletin queries against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_frame
from tonkm.catalog import bulletin as Q
from tonkm.catalog import bulletin_sql as S

CASES = [
    (Q.index_snapshots, S.INDEX_SNAPSHOTS_SQL),
    (Q.latest_index, S.LATEST_INDEX_SQL),
    (Q.headline_eligible, S.HEADLINE_ELIGIBLE_SQL),
    (Q.count_highlights, S.COUNT_HIGHLIGHTS_SQL),
    (Q.rank_movers, S.RANK_MOVERS_SQL),
    (Q.top_five_movers, S.TOP_FIVE_MOVERS_SQL),
    (Q.pick_headline, S.PICK_HEADLINE_SQL),
    (Q.headline, S.HEADLINE_SQL),
    (Q.month_summary, S.MONTH_SUMMARY_SQL),
    (Q.display_formats, S.DISPLAY_FORMATS_SQL),
    (Q.describe_move, S.DESCRIBE_MOVE_SQL),
    (Q.describe_vs_market, S.DESCRIBE_VS_MARKET_SQL),
    (Q.short_place, S.SHORT_PLACE_SQL),
    (Q.table_place, S.TABLE_PLACE_SQL),
    (Q.bulletin_table, S.BULLETIN_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    got = query(spark, tables_dir).toPandas()
    expected = duck_frame(tables_dir, sql)
    assert_same_rows(got, expected)
