"""Reference SQL (DuckDB dialect) stating what the index queries return.

Written independently of the Spark plans: the panel grid is an explicit
period × corridor product, the expanding statistics are DuckDB's windowed
``median`` and ``mad``. Views are named after the tables of a table folder.
The tests run these against the same tables and compare.
"""

from __future__ import annotations

# The index chain at default parameters, as common table expressions.
INDEX_CHAIN_SQL = """
WITH erows AS (
  SELECT *, origin_name || ' → ' || dest_name AS corridor
  FROM freight_extract
  WHERE regexp_matches(vehicle_config, 'tractocam', 'i')
    AND paid > 0 AND zero_value_trips = 0 AND liquid_trips = 0 AND km >= 200
    AND coalesce(origin_code <> dest_code, true)
    AND origin_name IS NOT NULL AND dest_name IS NOT NULL
),
cells AS (
  SELECT month, corridor,
         coalesce(sum(paid), 0) / nullif(coalesce(sum(kg), 0) / 1000 * avg(km), 0) AS rate,
         coalesce(sum(trips), 0)::BIGINT AS trips,
         coalesce(sum(kg), 0)::DOUBLE AS kg,
         coalesce(sum(kg), 0) / 1000 / nullif(coalesce(sum(trips), 0), 0) AS density
  FROM erows GROUP BY month, corridor
),
totals AS (SELECT corridor, sum(trips)::BIGINT AS trips FROM cells GROUP BY corridor),
top AS (
  SELECT (row_number() OVER (ORDER BY trips DESC, corridor))::INTEGER AS rank, corridor, trips
  FROM totals QUALIFY rank <= 20
),
top_cells AS (SELECT c.*, t.rank FROM cells c JOIN top t USING (corridor)),
dens AS (
  SELECT corridor, sum(kg) / 1000 / nullif(sum(trips), 0) AS density
  FROM top_cells GROUP BY corridor
),
light AS (SELECT corridor, density FROM dens WHERE density < 10),
dense AS (SELECT rank, corridor FROM top WHERE corridor NOT IN (SELECT corridor FROM light)),
dense_cells AS (SELECT * FROM top_cells WHERE corridor NOT IN (SELECT corridor FROM light)),
periods AS (
  SELECT month, row_number() OVER (ORDER BY month) AS ord
  FROM (SELECT DISTINCT month FROM dense_cells)
),
grid AS (
  SELECT p.month, p.ord, d.corridor, c.rate
  FROM periods p CROSS JOIN dense d
  LEFT JOIN dense_cells c ON c.month = p.month AND c.corridor = d.corridor
),
chg AS (
  SELECT g.month, g.corridor,
         ln(CASE WHEN g.rate > 0 THEN g.rate END) - ln(CASE WHEN q.rate > 0 THEN q.rate END) AS log_change
  FROM grid g LEFT JOIN grid q ON q.corridor = g.corridor AND q.ord = g.ord - 1
),
changes AS (
  SELECT * FROM chg
  WHERE month IN (SELECT month FROM chg GROUP BY month HAVING count(log_change) > 0)
),
vol AS (SELECT corridor, stddev_samp(log_change) AS volatility FROM changes GROUP BY corridor),
volatile AS (SELECT corridor, volatility FROM vol WHERE volatility > 0.20),
kept AS (SELECT rank, corridor FROM dense WHERE corridor NOT IN (SELECT corridor FROM volatile)),
kept_changes AS (SELECT * FROM changes WHERE corridor IN (SELECT corridor FROM kept)),
factor AS (
  SELECT month, median(CASE WHEN corridor IN (SELECT corridor FROM kept) THEN log_change END) AS factor
  FROM changes GROUP BY month
),
resid AS (
  SELECT k.month, k.corridor, k.log_change, f.factor, k.log_change - f.factor AS residual
  FROM kept_changes k JOIN factor f USING (month)
),
hist AS (
  SELECT *,
    median(residual) OVER w AS med_all,
    mad(residual) OVER w AS mad_all,
    count(residual) OVER w AS n_ok,
    count(*) OVER w AS n_all
  FROM resid
  WINDOW w AS (PARTITION BY corridor ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT month, corridor, log_change, factor, residual,
    CASE WHEN n_ok >= 12 THEN med_all END AS median_before,
    CASE WHEN n_ok >= 12 AND n_ok = n_all THEN mad_all END AS mad_before,
    CASE WHEN n_ok >= 12 THEN mad_all END AS mad_skip
  FROM hist
),
z AS (
  SELECT *,
    CASE WHEN mad_before IS NOT NULL
         THEN 0.6745 * (residual - median_before) / greatest(mad_before, 0.02) END AS z,
    CASE WHEN mad_skip IS NOT NULL
         THEN 0.6745 * (residual - median_before) / greatest(mad_skip, 0.02) END AS z_skip
  FROM scored
),
kept_panel AS (SELECT * FROM dense_cells WHERE corridor IN (SELECT corridor FROM kept)),
last_period AS (SELECT max(month) AS period FROM dense_cells)
"""

ELIGIBLE_ROWS_SQL = """
SELECT * FROM freight_extract
WHERE regexp_matches(vehicle_config, 'tractocam', 'i')
  AND paid > 0 AND zero_value_trips = 0 AND liquid_trips = 0 AND km >= 200
  AND coalesce(origin_code <> dest_code, true)
"""

CORRIDOR_LABELS_SQL = INDEX_CHAIN_SQL + """
SELECT corridor, arg_min(origin_name, (origin_name, dest_name)) AS origin_name,
       arg_min(dest_name, (origin_name, dest_name)) AS dest_name, count(*)::BIGINT AS rows,
       coalesce(sum(trips), 0)::BIGINT AS trips
FROM erows GROUP BY corridor
"""

MATCH_CORRIDORS_SQL = INDEX_CHAIN_SQL + """
SELECT corridor, count(*)::BIGINT AS rows, coalesce(sum(trips), 0)::BIGINT AS trips
FROM erows WHERE regexp_matches(corridor, 'SERENA.*SANTA FE', 'i') GROUP BY corridor
"""

CELL_RATES_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, rate FROM cells"

CELL_SUPPORT_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, trips, kg, density FROM cells"

ROUNDED_DENSITIES_SQL = INDEX_CHAIN_SQL + """
SELECT month, corridor, printf('%.1f', density)::DOUBLE + 0.0 AS density_1,
       printf('%.0f', density)::DOUBLE + 0.0 AS density_0
FROM cells WHERE density IS NOT NULL
"""

TOP_CORRIDORS_SQL = INDEX_CHAIN_SQL + "SELECT rank, corridor, trips FROM top"

TOP_CORRIDOR_CELLS_SQL = INDEX_CHAIN_SQL + \
    "SELECT month, corridor, rate, trips, kg, density FROM top_cells"

LIGHT_CORRIDORS_SQL = INDEX_CHAIN_SQL + "SELECT corridor, density FROM light"

LOG_CHANGES_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, log_change FROM changes"

VOLATILE_CORRIDORS_SQL = INDEX_CHAIN_SQL + "SELECT corridor, volatility FROM volatile"

KEPT_PANEL_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, rate, trips, kg FROM kept_panel"

MARKET_FACTOR_SQL = INDEX_CHAIN_SQL + "SELECT month, factor FROM factor"

RESIDUALS_SQL = INDEX_CHAIN_SQL + \
    "SELECT month, corridor, log_change, factor, residual FROM resid"

EXPANDING_MEDIAN_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, median_before FROM z"

EXPANDING_MAD_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, mad_before FROM z"

ROBUST_Z_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, residual, z FROM z"

ROBUST_Z_SKIP_SQL = INDEX_CHAIN_SQL + "SELECT month, corridor, residual, z_skip AS z FROM z"

CORRIDOR_INDEX_HISTORY_SQL = INDEX_CHAIN_SQL + """
SELECT p.month, p.corridor, p.rate, p.trips, p.kg, z.log_change, z.factor, z.residual, z.z
FROM kept_panel p LEFT JOIN z USING (month, corridor)
"""

LATEST_SNAPSHOT_SQL = INDEX_CHAIN_SQL + """
SELECT l.period::INTEGER AS period, k.corridor,
  printf('%.1f', c.rate)::DOUBLE + 0.0 AS rate,
  printf('%.1f', 100 * z.log_change)::DOUBLE + 0.0 AS change_pct,
  printf('%.1f', 100 * z.residual)::DOUBLE + 0.0 AS residual_pct,
  c.trips,
  printf('%.2f', z.z)::DOUBLE + 0.0 AS z,
  printf('%.1f', c.kg / 1000 / nullif(c.trips, 0))::DOUBLE + 0.0 AS density
FROM kept k CROSS JOIN last_period l
LEFT JOIN kept_panel c ON c.corridor = k.corridor AND c.month = l.period
LEFT JOIN z ON z.corridor = k.corridor AND z.month = l.period
"""

CORRIDOR_STATUS_SQL = INDEX_CHAIN_SQL + """
SELECT t.corridor, t.rank, t.trips, d.density,
  CASE WHEN l.corridor IS NULL THEN v.volatility END AS volatility,
  CASE WHEN l.corridor IS NOT NULL THEN 'light'
       WHEN vv.corridor IS NOT NULL THEN 'volatile' ELSE 'kept' END AS status
FROM top t LEFT JOIN dens d USING (corridor)
LEFT JOIN light l USING (corridor)
LEFT JOIN vol v USING (corridor)
LEFT JOIN volatile vv USING (corridor)
"""

ROUTE_SERIES_SQL = INDEX_CHAIN_SQL + """
SELECT month,
  coalesce(sum(paid), 0) / nullif(coalesce(sum(kg), 0) / 1000 * avg(km), 0) AS rate,
  printf('%.0f', coalesce(sum(paid), 0) / nullif(coalesce(sum(kg), 0) / 1000 * avg(km), 0))::DOUBLE + 0.0
    AS rate_rounded,
  coalesce(sum(trips), 0)::BIGINT AS trips
FROM erows WHERE regexp_matches(corridor, 'SERENA.*SANTA FE', 'i') GROUP BY month
"""

ROUTE_DISTANCE_CHECK_SQL = INDEX_CHAIN_SQL + """
SELECT corridor, count(DISTINCT km)::BIGINT AS distinct_km, min(km) AS min_km, max(km) AS max_km,
       count(DISTINCT km) <= 1 AS constant
FROM erows GROUP BY corridor
"""

EXTRACT_COVERAGE_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT month)::BIGINT AS months,
  substr(min(month)::VARCHAR, 1, 4) || '-' || substr(min(month)::VARCHAR, 5, 2) AS first_month,
  substr(max(month)::VARCHAR, 1, 4) || '-' || substr(max(month)::VARCHAR, 5, 2) AS last_month
FROM freight_extract
"""

PLACE_SPELLINGS_SQL = """
WITH ends AS (
  SELECT origin_code AS code, origin_name AS name FROM freight_extract
  UNION ALL SELECT dest_code, dest_name FROM freight_extract
),
named AS (SELECT code, name, count(*) AS n FROM ends WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT code, count(*)::BIGINT AS spellings, list_sort(list(name)) AS names, sum(n)::BIGINT AS mentions
FROM named GROUP BY code HAVING count(*) > 1
"""

CORRIDOR_DISTANCE_MODES_SQL = INDEX_CHAIN_SQL + """
, per_km AS (SELECT corridor, km, count(*) AS n FROM erows WHERE km IS NOT NULL GROUP BY corridor, km)
SELECT corridor, km AS usual_km, (sum(n) OVER (PARTITION BY corridor))::BIGINT AS rows,
       ((sum(n) OVER (PARTITION BY corridor)) - n)::BIGINT AS off_rows
FROM per_km
QUALIFY row_number() OVER (PARTITION BY corridor ORDER BY n DESC, km) = 1
"""

MARKET_INDEX_LEVEL_SQL = INDEX_CHAIN_SQL + """
SELECT month, factor,
  100 * exp(sum(coalesce(factor, 0)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    AS level
FROM factor
"""
