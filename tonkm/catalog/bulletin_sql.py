"""Reference SQL (DuckDB dialect) stating what the bulletin queries return.

Documents are parsed with DuckDB's JSON functions, title case is rebuilt from
letter runs, and numbers are formatted with ``printf``/``format``, which round
the exact binary value half-even like the Spark side.
"""

from __future__ import annotations

SNAPSHOT_CHAIN_SQL = r"""
WITH docs AS (
  SELECT file_name, body::JSON AS j
  FROM index_documents WHERE regexp_matches(file_name, '^indice_.*\.json$')
),
heads AS (
  SELECT file_name, j->>'mes_analizado' AS month,
         (j->>'meses_disponibles')::BIGINT AS months_available,
         CASE WHEN isnan((j->>'factor_comun_pct')::DOUBLE) THEN NULL
              ELSE (j->>'factor_comun_pct')::DOUBLE END AS factor_pct
  FROM docs
),
raw AS (
  SELECT d.file_name, e.key AS corridor,
         (e.value->>'flete_ton_km')::DOUBLE AS rate,
         (e.value->>'variacion_pct')::DOUBLE AS change_pct,
         (e.value->>'residuo_pct')::DOUBLE AS residual_pct,
         (e.value->>'viajes')::BIGINT AS trips,
         (e.value->>'z_sombra')::DOUBLE AS z,
         (e.value->>'densidad')::DOUBLE AS density
  FROM docs d, json_each(d.j->'corredores') e
),
snap AS (
  SELECT h.file_name, h.month, h.months_available, h.factor_pct, r.corridor,
    CASE WHEN isnan(r.rate) THEN NULL ELSE r.rate END AS rate,
    CASE WHEN isnan(r.change_pct) THEN NULL ELSE r.change_pct END AS change_pct,
    CASE WHEN isnan(r.residual_pct) THEN NULL ELSE r.residual_pct END AS residual_pct,
    r.trips,
    CASE WHEN isnan(r.z) THEN NULL ELSE r.z END AS z,
    CASE WHEN isnan(r.density) THEN NULL ELSE r.density END AS density,
    split_part(r.corridor, ' → ', 1) AS origin,
    CASE WHEN strpos(r.corridor, ' → ') > 0
         THEN substr(r.corridor, strpos(r.corridor, ' → ') + 3) END AS dest
  FROM heads h JOIN raw r USING (file_name)
),
elig AS (
  SELECT *, coalesce(trips >= 500 AND coalesce(density, 99) >= 12, false) AS eligible FROM snap
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY file_name
             ORDER BY abs(residual_pct) DESC NULLS LAST, corridor))::INTEGER AS rank
  FROM elig
),
highlights AS (
  SELECT h.file_name, h.month,
    (SELECT count(*) FROM elig e WHERE e.file_name = h.file_name AND e.eligible
        AND abs(e.residual_pct) >= 8)::BIGINT AS highlights
  FROM heads h
),
cand AS (
  SELECT r.*, max(eligible::INT) OVER (PARTITION BY file_name) = 1 AS from_eligible FROM ranked r
),
pick AS (
  SELECT file_name, corridor, change_pct, residual_pct, from_eligible, origin, dest
  FROM cand WHERE (eligible OR NOT from_eligible) AND residual_pct IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY rank) = 1
)
"""

# Python-style title case: first letter of each letter run upper, the rest lower.
_TITLE = r"""array_to_string(list_transform(regexp_extract_all({x}, '(\p{{L}}+|\P{{L}}+)'),
    lambda r: CASE WHEN regexp_matches(r, '^\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"""


def _title(x: str) -> str:
    return _TITLE.format(x=x)


def _move(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) < 3 THEN 'estable' "
            f"WHEN {x} > 0 THEN 'subió ' || printf('%.0f', abs({x})) || '%' "
            f"ELSE 'bajó ' || printf('%.0f', abs({x})) || '%' END")


def _vs(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN abs({x}) < 3 THEN 'igual que el promedio' "
            f"WHEN {x} > 0 THEN printf('%.0f', abs({x})) || '% más que el promedio' "
            f"ELSE printf('%.0f', abs({x})) || '% menos que el promedio' END")


def _short(x: str) -> str:
    return _title(f"regexp_extract({x}, '\\S+')")


def _table(x: str) -> str:
    return _title(f"regexp_replace({x}, ' [^ ]*$', '')")


INDEX_SNAPSHOTS_SQL = SNAPSHOT_CHAIN_SQL + """
SELECT file_name, month, months_available, factor_pct, corridor, rate, change_pct, residual_pct,
       trips, z, density FROM snap
"""

LATEST_INDEX_SQL = SNAPSHOT_CHAIN_SQL + """
SELECT file_name, month, months_available, factor_pct, corridor, rate, change_pct, residual_pct,
       trips, z, density FROM snap WHERE file_name = (SELECT max(file_name) FROM docs)
"""

HEADLINE_ELIGIBLE_SQL = SNAPSHOT_CHAIN_SQL + "SELECT file_name, corridor, eligible FROM elig"

COUNT_HIGHLIGHTS_SQL = SNAPSHOT_CHAIN_SQL + "SELECT file_name, month, highlights FROM highlights"

RANK_MOVERS_SQL = SNAPSHOT_CHAIN_SQL + "SELECT file_name, corridor, rank FROM ranked"

TOP_FIVE_MOVERS_SQL = SNAPSHOT_CHAIN_SQL + """
SELECT rank, corridor, rate, change_pct, residual_pct FROM ranked
WHERE file_name = (SELECT max(file_name) FROM docs) AND rank <= 5
"""

PICK_HEADLINE_SQL = SNAPSHOT_CHAIN_SQL + \
    "SELECT file_name, corridor, change_pct, residual_pct, from_eligible FROM pick"

HEADLINE_SQL = SNAPSHOT_CHAIN_SQL + f"""
SELECT h.file_name, h.month,
  CASE WHEN p.corridor IS NULL OR abs(p.residual_pct) < 8 THEN
         CASE WHEN abs(h.factor_pct) < 3
              THEN 'El costo de transportar carga se mantuvo estable este mes'
              ELSE 'El costo de transportar carga ' || ({_move('h.factor_pct')})
                   || ' en promedio, sin corredores fuera del patrón' END
       ELSE {_short('p.origin')} || '–' || {_short('p.dest')} || ' '
            || CASE WHEN p.residual_pct > 0 THEN 'subió' ELSE 'bajó' END || ' '
            || printf('%.0f', abs(p.change_pct)) || '% mientras el mercado se movió '
            || ({_move('h.factor_pct')})
  END AS headline
FROM heads h LEFT JOIN pick p USING (file_name)
"""

MONTH_SUMMARY_SQL = SNAPSHOT_CHAIN_SQL + f"""
SELECT h.file_name, h.month,
  'El costo de transportar carga se movió ' || ({_move('h.factor_pct')}) || ' en promedio este mes'
  || CASE WHEN c.highlights = 0 THEN ', y ningún corredor importante se salió de ese patrón.'
          ELSE '. ' || c.highlights::VARCHAR
               || ' corredor(es) se movieron con dinámica propia; ver la tabla.' END AS summary
FROM heads h JOIN highlights c USING (file_name)
"""

DISPLAY_FORMATS_SQL = SNAPSHOT_CHAIN_SQL + """
SELECT file_name, corridor,
  '$' || format('{:,.0f}', rate) AS cost_text,
  format('{:,}', trips) AS trips_text,
  month AS period_text,
  replace(month, '-', '') AS period_code
FROM snap
"""

DESCRIBE_MOVE_SQL = SNAPSHOT_CHAIN_SQL + f"""
SELECT file_name, corridor, {_move('change_pct')} AS change_text, {_move('factor_pct')} AS factor_text
FROM snap
"""

DESCRIBE_VS_MARKET_SQL = SNAPSHOT_CHAIN_SQL + f"""
SELECT file_name, corridor, {_vs('residual_pct')} AS vs_text FROM snap
"""

_PLACES = """
, places AS (
  SELECT DISTINCT place FROM (SELECT origin AS place FROM snap UNION ALL SELECT dest FROM snap)
  WHERE place IS NOT NULL
)
"""

SHORT_PLACE_SQL = SNAPSHOT_CHAIN_SQL + _PLACES + f"SELECT place, {_short('place')} AS short FROM places"

TABLE_PLACE_SQL = SNAPSHOT_CHAIN_SQL + _PLACES + f'SELECT place, {_table("place")} AS "table" FROM places'

BULLETIN_TABLE_SQL = SNAPSHOT_CHAIN_SQL + f"""
SELECT file_name, month, rank,
  {_table('origin')} || ' → ' || {_table('dest')} AS route,
  '$' || format('{{:,.0f}}', rate) AS cost,
  {_move('change_pct')} AS change,
  {_vs('residual_pct')} AS vs_market,
  format('{{:,}}', trips) AS trips
FROM ranked
"""
