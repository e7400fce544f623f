"""Reference SQL (DuckDB dialect) stating what the market and revision queries return.

Written independently of the Spark plans: leave-one-out rates come from a self-join of
each cell's rows, thresholds from comparing every score with every other.
"""

from __future__ import annotations

from tonkm.catalog.index_sql import ELIGIBLE_ROWS_SQL, INDEX_CHAIN_SQL
from tonkm.catalog.ingest_sql import PROJECT_CONTRACT_SQL
from tonkm.schema import EXTRACT_COLUMNS

REFERENCE_COST_GAP_SQL = f"""
WITH priced AS (
  SELECT *, paid / trips AS per_trip, month // 100 * 2 + (month % 100 > 6)::INTEGER AS half
  FROM ({ELIGIBLE_ROWS_SQL}) WHERE trips > 0 AND origin_code IS NOT NULL AND dest_code IS NOT NULL
),
entries AS (SELECT origin_code, dest_code, half, median(per_trip) AS cost FROM priced GROUP BY ALL),
in_force AS (
  SELECT e.origin_code, e.dest_code, e.half, arg_max(b.cost, b.half) AS cost
  FROM entries e LEFT JOIN entries b ON b.origin_code = e.origin_code AND b.dest_code = e.dest_code AND b.half < e.half
  GROUP BY ALL
)
SELECT month, origin_code, dest_code, sum(trips)::BIGINT AS trips, sum(paid) / sum(trips) AS paid_per_trip,
  any_value(cost) AS reference_cost, sum(paid) / sum(trips) / any_value(cost) AS ratio,
  CASE WHEN any_value(cost) IS NOT NULL THEN coalesce(sum(trips) FILTER (per_trip < cost), 0)::BIGINT END AS trips_below
FROM priced JOIN in_force USING (origin_code, dest_code, half) GROUP BY month, origin_code, dest_code
"""

MOVE_PRECISION_SQL = INDEX_CHAIN_SQL + """
, numbered AS (SELECT *, row_number() OVER () AS id FROM erows WHERE corridor IN (SELECT corridor FROM kept)),
without AS (
  SELECT a.month, a.corridor, a.id, sum(b.paid) / nullif(coalesce(sum(b.kg), 0) / 1000 * avg(b.km), 0) AS rate
  FROM numbered a LEFT JOIN numbered b ON b.month = a.month AND b.corridor = a.corridor AND b.id <> a.id
  GROUP BY a.month, a.corridor, a.id
),
errors AS (
  SELECT month, corridor, count(*) AS rows,
    CASE WHEN count(*) > 1 AND bool_and(coalesce(rate > 0, false))
         THEN (count(*) - 1) * var_pop(ln(CASE WHEN rate > 0 THEN rate END)) END AS variance
  FROM without GROUP BY month, corridor
)
SELECT z.month, z.corridor, z.log_change, z.residual, e.rows::BIGINT AS rows, b.rows::BIGINT AS rows_before,
  sqrt(e.variance + b.variance) AS std_error
FROM z JOIN periods p ON p.month = z.month JOIN periods q ON q.ord = p.ord - 1
JOIN errors e ON e.month = p.month AND e.corridor = z.corridor
JOIN errors b ON b.month = q.month AND b.corridor = z.corridor
WHERE z.log_change IS NOT NULL
"""

LOADED_TRIPS_SQL = """
SELECT month, sum(trips)::BIGINT AS loaded_trips, sum(trips * km)::DOUBLE AS loaded_km FROM freight_extract
WHERE regexp_matches(vehicle_config, 'tractocam', 'i') AND trips > 0 AND km > 0 AND origin_code <> dest_code GROUP BY month
"""

ALERT_CALIBRATION_SQL = INDEX_CHAIN_SQL + """
, scores AS (SELECT month, abs(z) AS t FROM z WHERE z IS NOT NULL),
limits AS (SELECT unnest([10, 20, 100])::INTEGER AS one_in),
thresholds AS (
  SELECT one_in, min(t) AS threshold FROM limits, scores s
  WHERE (SELECT count(*) FROM scores o WHERE o.t > s.t) * one_in <= (SELECT count(*) FROM scores) GROUP BY one_in
)
SELECT one_in, (SELECT count(*) FROM scores)::BIGINT AS scores, (SELECT count(DISTINCT month) FROM scores)::BIGINT AS months,
  threshold, (SELECT count(*) FROM scores WHERE t > threshold)::BIGINT AS alerts
FROM limits LEFT JOIN thresholds USING (one_in)
"""

CHANGE_BREAKDOWN_SQL = INDEX_CHAIN_SQL + """
, loads AS (
  SELECT month, corridor, ln(CASE WHEN density > 0 THEN density END) AS load,
    lag(ln(CASE WHEN density > 0 THEN density END)) OVER (PARTITION BY corridor ORDER BY month) AS load_before
  FROM kept_panel
)
SELECT month, corridor, log_change, load_before - load AS load_effect, log_change - (load_before - load) AS price_effect
FROM z JOIN loads USING (month, corridor) WHERE log_change IS NOT NULL
"""

_COLUMNS = ", ".join(EXTRACT_COLUMNS)

SOURCE_REVISIONS_SQL = f"""
WITH source AS (SELECT file_month AS of, {_COLUMNS} FROM ({PROJECT_CONTRACT_SQL})),
stored AS (SELECT month AS of, {_COLUMNS} FROM freight_extract),
books AS (
  SELECT file_name, regexp_extract(file_name, '(\\d{{6}})', 1)::INTEGER AS of FROM workbook_files
  WHERE regexp_full_match(file_name, 'EstadisticasRNDC_(\\d{{6}})\\.xlsx')
),
removed AS (SELECT of, count(*) AS n FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM source) GROUP BY of),
added AS (SELECT of, count(*) AS n FROM (SELECT * FROM source EXCEPT ALL SELECT * FROM stored) GROUP BY of)
SELECT of AS month, file_name, (SELECT count(*) FROM stored s WHERE s.of = books.of)::BIGINT AS stored_rows,
  (SELECT count(*) FROM source s WHERE s.of = books.of)::BIGINT AS source_rows,
  coalesce(r.n, 0)::BIGINT AS removed, coalesce(a.n, 0)::BIGINT AS added, coalesce(r.n, 0) + coalesce(a.n, 0) > 0 AS changed
FROM books LEFT JOIN removed r USING (of) LEFT JOIN added a USING (of)
WHERE of IN (SELECT of FROM stored)
"""

CORRIDOR_INFLUENCE_SQL = INDEX_CHAIN_SQL + """
, moves AS (SELECT month, corridor, log_change, factor FROM resid WHERE log_change IS NOT NULL)
SELECT m.month, m.corridor, any_value(m.log_change) AS log_change, any_value(m.factor) AS factor,
  median(o.log_change) AS factor_without, any_value(m.factor) - median(o.log_change) AS influence
FROM moves m LEFT JOIN moves o ON o.month = m.month AND o.corridor <> m.corridor GROUP BY m.month, m.corridor
"""
