"""The corridor index, composed from the operators, over one scope or many.

``build_index`` runs the whole method on eligible corridor rows:

1. cells: one aggregation of fact rows into (month, corridor) cells;
2. top corridors by whole-history trips (``top_n``, ties by label);
3. light corridors (whole-history density under ``min_density``) removed;
4. log changes between consecutive panel periods;
5. volatile corridors (sample deviation over ``max_volatility``) removed;
6. market factor (median change) and residuals;
7. robust score of each residual against the corridor's own past.

Selection looks at the whole history, so a new month can change membership and
restate past factors. With ``by=('as_of',)`` every step is keyed by a
restatement cut as well, and all cuts are computed in the same jobs.

Only step 1 touches fact rows. Everything after it works on cells, which Spark
reuses across the branches of the plan (the cell exchange is reused, so the
facts are scanned once per query).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonkm.config import IndexConfig
from tonkm.functions.numbers import month_text, round_exact
from tonkm.operators import cells as C
from tonkm.operators import panel as P
from tonkm.operators.robust import index_score, robust_scores
from tonkm.sources.workspace import materialize


class CorridorIndex:
    """The frames of one index computation.

    Three frames are materialised, each on first use: the cells (the only
    fact-sized work happens before them), the membership of the top corridors
    (at most ``top_n`` rows per scope) and the scored panel (at most ``top_n``
    × periods rows per scope). Every other frame is a projection or a small
    join of those, so a query pays only for the stages it needs.
    """

    def __init__(self, cells: DataFrame, cfg: IndexConfig, by: Sequence[str] = (),
                 members: DataFrame | None = None):
        self.cfg = cfg
        self.by = tuple(by)
        self._raw_cells = cells
        self._members = members

    @cached_property
    def cells(self) -> DataFrame:
        """Every corridor's (by…, month, corridor) cells."""
        return materialize(self._raw_cells)

    @cached_property
    def members(self) -> DataFrame:
        """by…, rank, corridor, trips, density, light of the top corridors."""
        if self._members is not None:
            return self._members
        return materialize(P.top_members(self.cells, self.cfg, self.by))

    @property
    def top(self) -> DataFrame:
        return self.members.select(*self.by, "rank", "corridor", "trips")

    @property
    def density(self) -> DataFrame:
        return self.members.select(*self.by, "corridor", "density")

    @property
    def light(self) -> DataFrame:
        return self.members.where(F.col("light")).select(*self.by, "corridor", "density")

    @property
    def dense(self) -> DataFrame:
        return self.members.where(~F.col("light")).select(*self.by, "rank", "corridor")

    def _flagged_cells(self) -> DataFrame:
        flags = self.members.select(*self.by, "corridor", "rank", "light")
        return C.keep_corridors(self.cells, flags, self.by)

    @property
    def top_cells(self) -> DataFrame:
        """Cells of the top corridors, with their rank."""
        return self._flagged_cells().drop("light")

    @property
    def dense_cells(self) -> DataFrame:
        """Cells of the top corridors that are not light, with their rank."""
        return self._flagged_cells().where(~F.col("light")).drop("light")

    @cached_property
    def panel(self) -> DataFrame:
        """Every dense corridor's changes, volatility, factor, residual and scores."""
        grid = P.panel_grid(self.dense_cells, self.dense, self.cfg.top_n, self.by)
        return materialize(robust_scores(P.scored_changes(grid, self.cfg, self.by), self.cfg, self.by))

    @property
    def changes(self) -> DataFrame:
        return self.panel.select(*self.by, "month", "corridor", "log_change")

    @property
    def volatility(self) -> DataFrame:
        return self.panel.groupBy(*self.by, "corridor").agg(F.max("volatility").alias("volatility"))

    @property
    def volatile(self) -> DataFrame:
        return self.volatility.where(F.col("volatility") > self.cfg.max_volatility)

    @property
    def kept(self) -> DataFrame:
        """by…, rank, corridor: top, not light, not volatile."""
        return C.drop_corridors(self.dense, self.volatile, self.by)

    @property
    def kept_panel(self) -> DataFrame:
        """Cells of kept corridors."""
        return C.keep_corridors(self.dense_cells.drop("rank"), self.kept.select(*self.by, "corridor"), self.by)

    @property
    def scores(self) -> DataFrame:
        """Residual rows of kept corridors with medians, MADs and scores."""
        return index_score(self.panel.where(~F.col("volatile")).drop("volatility", "volatile"), self.cfg)

    def history(self) -> DataFrame:
        """Every kept cell with its change, factor, residual and score."""
        s = self.scores.select(*self.by, "month", "corridor", "log_change", "factor", "residual", "z")
        return self.kept_panel.select(*self.by, "month", "corridor", "rate", "trips", "kg") \
            .join(s, [*self.by, "month", "corridor"], "left")

    def panel_span(self) -> DataFrame:
        """by…, period, months_available: the last panel period (any dense
        corridor's last month) and the number of panel periods, in one aggregate."""
        return self.dense_cells.groupBy(*self.by).agg(
            F.max("month").alias("period"), F.count_distinct("month").alias("months_available"))

    def last_period(self) -> DataFrame:
        """by…, period: the last panel period."""
        return self.panel_span().select(*self.by, "period")


def build_index(rows: DataFrame, cfg: IndexConfig = IndexConfig(),
                by: Sequence[str] = ()) -> CorridorIndex:
    """The index over corridor rows (eligible rows with a ``corridor`` column)."""
    return index_from_cells(C.aggregate_cells(rows, by), cfg, by)


def index_from_cells(cells: DataFrame, cfg: IndexConfig = IndexConfig(),
                     by: Sequence[str] = (), members: DataFrame | None = None) -> CorridorIndex:
    """The index over (by…, month, corridor) cells.

    With ``members`` (shaped like ``top_members``) the top corridors are known,
    and the cells need only hold theirs.
    """
    return CorridorIndex(cells, cfg, by, members)


def latest_snapshot(ix: CorridorIndex) -> DataFrame:
    """One row per kept corridor for the last panel period, rounded as published.

    Output: by…, period, corridor, rate, change_pct, residual_pct, trips, z,
    density. A corridor without a cell (or a change) in that period still has a
    row, with nulls. Rates, percentages and density round to 1 place, z to 2.
    """
    by = ix.by
    keyed = _join_scope(ix.kept.select(*by, "corridor"), ix.last_period(), by, broadcast=True) \
        .withColumnRenamed("period", "month")
    cell = ix.kept_panel.select(*by, "month", "corridor", "rate", "trips", "kg")
    score = ix.scores.select(*by, "month", "corridor", "log_change", "residual", "z")
    snap = keyed.join(cell, [*by, "month", "corridor"], "left") \
        .join(score, [*by, "month", "corridor"], "left")
    return snap.select(
        *by,
        F.col("month").alias("period"),
        "corridor",
        round_exact("rate", 1).alias("rate"),
        round_exact(F.col("log_change") * 100, 1).alias("change_pct"),
        round_exact(F.col("residual") * 100, 1).alias("residual_pct"),
        F.col("trips").cast("long").alias("trips"),
        round_exact("z", 2).alias("z"),
        round_exact(F.try_divide(F.col("kg") / 1000, F.col("trips")), 1).alias("density"),
    )


def snapshot_factor(ix: CorridorIndex) -> DataFrame:
    """by…, factor_pct: the market factor of the last panel period, rounded to 1 place."""
    by = ix.by
    factor = P.market_factor(ix.panel, by)
    last = ix.last_period().withColumnRenamed("period", "month")
    return last.join(factor, [*by, "month"], "left") \
        .select(*by, round_exact(F.col("factor") * 100, 1).alias("factor_pct"))


def index_document(ix: CorridorIndex) -> DataFrame:
    """The index document per scope as a row of nested fields.

    Output: by…, month (yyyyMM int), document (struct with the document's keys).
    Corridors are sorted by label, and so is the volatile list.
    """
    by = ix.by
    snap = latest_snapshot(ix)
    entries = snap.groupBy(*by).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(
        F.col("corridor").alias("key"),
        F.struct(
            F.col("rate").alias("flete_ton_km"),
            F.col("change_pct").alias("variacion_pct"),
            F.col("residual_pct").alias("residuo_pct"),
            F.col("trips").alias("viajes"),
            F.col("z").alias("z_sombra"),
            F.col("density").alias("densidad"),
        ).alias("value"),
    )))).alias("corredores"))
    vol = ix.volatile.groupBy(*by).agg(F.array_sort(F.collect_list("corridor")).alias("volatile"))
    head = _join_scope(ix.panel_span(), snapshot_factor(ix), by)
    head = _join_scope(head, vol, by, "left")
    head = _join_scope(head, entries, by, "left")
    empty = F.array().cast("array<string>")
    doc = F.struct(
        month_text("period").alias("mes_analizado"),
        F.col("months_available").cast("long").alias("meses_disponibles"),
        F.coalesce(F.col("volatile"), empty).alias("corredores_excluidos_por_volatilidad"),
        F.col("factor_pct").alias("factor_comun_pct"),
        F.lit(ix.cfg.detection_note).alias("detección"),
        F.col("corredores").alias("corredores"),
    )
    return head.where(F.col("period").isNotNull()).select(*by, F.col("period").alias("month"),
                                                           doc.alias("document"))


def _join_scope(a: DataFrame, b: DataFrame, by: Sequence[str], how: str = "inner",
                broadcast: bool = False) -> DataFrame:
    """Add the columns of ``b`` (one row per scope) to the rows of ``a``.

    With scope keys this is an equi-join on them, broadcast when asked (``b``
    then has one row per scope, a bound of the months of history). Unscoped,
    ``b`` has one row and its columns come in as scalar subqueries.
    """
    if by:
        return a.join(F.broadcast(b) if broadcast else b, list(by), how)
    return a.select("*", *[b.select(c).scalar().alias(c) for c in b.columns])


def document_json(document: Column | str = "document") -> Column:
    """The document as JSON text, keeping non-ASCII text and null fields."""
    col = F.col(document) if isinstance(document, str) else document
    return F.to_json(col, {"ignoreNullFields": "false"})


def corridor_status(ix: CorridorIndex) -> DataFrame:
    """Each top corridor with the figures behind keeping or excluding it.

    Output: by…, corridor, rank, trips, density, volatility, status
    ('light', 'volatile' or 'kept'). Volatility is only measured on dense
    corridors.
    """
    by = ix.by
    light = ix.light.select(*by, "corridor", F.lit(True).alias("_light"))
    vol = ix.volatility.join(ix.volatile.select(*by, "corridor", F.lit(True).alias("_volatile")),
                             [*by, "corridor"], "left")
    return (
        ix.top.join(ix.density, [*by, "corridor"], "left")
        .join(light, [*by, "corridor"], "left")
        .join(vol, [*by, "corridor"], "left")
        .select(
            *by, "corridor", F.col("rank").cast("int").alias("rank"), "trips", "density",
            F.when(F.col("_light").isNull(), F.col("volatility")).alias("volatility"),
            F.when(F.col("_light"), F.lit("light"))
            .when(F.col("_volatile"), F.lit("volatile"))
            .otherwise(F.lit("kept")).alias("status"),
        )
    )
