"""Reference SQL (DuckDB dialect) stating what the ingest and audit queries return."""

from __future__ import annotations

from tonkm.schema import CONTRACT_HEADERS, MEASURE_HEADERS

_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _blank(x: str) -> str:
    return f"(trim({x}) IS NULL OR trim({x}) = '' OR trim({x}) IN ('NA', 'N/A'))"


def _numeric(x: str) -> str:
    return f"coalesce(regexp_full_match(trim({x}), '{_DECIMAL}'), false)"


def _cells() -> str:
    return ",\n    ".join(f"r.cells[list_position(a.headers, '{h}')] AS {h.lower()}" for h, _ in CONTRACT_HEADERS)


def _typed() -> str:
    ints = {"month", "origin_code", "dest_code", "trips", "zero_value_trips", "liquid_trips"}
    texts = {"vehicle_config", "origin_name", "dest_name", "cargo_code", "cargo_name"}
    out = []
    for h, c in CONTRACT_HEADERS:
        x = h.lower()
        if c in texts:
            out.append(f"{x} AS {c}")
        elif c in ints:
            kind = "INTEGER" if c == "month" else "BIGINT"
            out.append(f"CASE WHEN coalesce(regexp_full_match(trim({x}), '[+-]?\\d+'), false) "
                       f"THEN TRY_CAST(trim({x}) AS {kind}) END AS {c}")
        else:
            out.append(f"CASE WHEN {_numeric(x)} THEN TRY_CAST(trim({x}) AS DOUBLE) END AS {c}")
    return ",\n    ".join(out)


def _stat_columns() -> str:
    cols = ["count(d.row_id)::BIGINT AS rows"]
    for m in MEASURE_HEADERS:
        x = f"d.{m.lower()}"
        cols.append(f"count_if(d.row_id IS NOT NULL AND NOT {_blank(x)} AND NOT {_numeric(x)})::BIGINT AS bad_{m}")
        cols.append(f"count_if({_numeric(x)} AND TRY_CAST(trim({x}) AS DOUBLE) < 0)::BIGINT AS neg_{m}")
    cols.append("count_if(d.row_id IS NOT NULL AND NOT coalesce(trim(d.mes) = lpad(a.file_month::VARCHAR, 6, '0'),"
                " false))::BIGINT AS mismatched")
    cols.append(f"count_if(d.row_id IS NOT NULL AND {_blank('d.mercancia')})::BIGINT AS blank_labels")
    return ",\n    ".join(cols)


_REQUIRED = "[" + ", ".join(f"'{h}'" for h, _ in CONTRACT_HEADERS) + "]"

INGEST_CHAIN_SQL = f"""
WITH accepted AS (
  SELECT file_name,
         regexp_extract(file_name, '^EstadisticasRNDC_(\\d{{6}})\\.xlsx$', 1)::INTEGER AS file_month,
         coalesce(headers, []::VARCHAR[]) AS headers
  FROM workbook_files WHERE regexp_full_match(file_name, 'EstadisticasRNDC_(\\d{{6}})\\.xlsx')
),
done AS (SELECT DISTINCT month FROM freight_extract),
pending AS (SELECT * FROM accepted WHERE file_month NOT IN (SELECT month FROM done)),
decoded AS (
  SELECT r.row_id, r.file_name, a.file_month,
    {_cells()}
  FROM workbook_rows r JOIN accepted a USING (file_name)
),
stats AS (
  SELECT a.file_name, a.file_month, a.headers,
    list_sort(list_filter({_REQUIRED}, lambda h: NOT list_contains(a.headers, h))) AS missing,
    {_stat_columns()}
  FROM accepted a LEFT JOIN decoded d USING (file_name)
  GROUP BY a.file_name, a.file_month, a.headers
),
status AS (
  SELECT file_month AS month, file_name, rows,
    CASE WHEN len(missing) > 0 THEN 'required_columns'
         WHEN rows < 100000 THEN 'min_rows'
         WHEN {" + ".join(f"bad_{m}" for m in MEASURE_HEADERS)} > 0 THEN 'numeric'
         WHEN {" + ".join(f"neg_{m}" for m in MEASURE_HEADERS)} > 0 THEN 'non_negative'
         WHEN rows < 1 OR mismatched > 0 THEN 'single_month' END AS failed_check,
    coalesce(blank_labels / nullif(rows, 0) > 0.10, false) AS warning
  FROM stats
)
"""

DISCOVER_FILES_SQL = r"""
SELECT file_name,
  coalesce(regexp_full_match(file_name, 'EstadisticasRNDC_(\d{6})\.xlsx'), false) AS accepted,
  CASE WHEN regexp_full_match(file_name, 'EstadisticasRNDC_(\d{6})\.xlsx')
       THEN regexp_extract(file_name, '(\d{6})', 1)::INTEGER END AS month
FROM workbook_files WHERE suffix(file_name, '.xlsx')
"""

PENDING_MONTHS_SQL = INGEST_CHAIN_SQL + "SELECT file_month AS month, file_name FROM pending"

DECODE_WORKBOOKS_SQL = INGEST_CHAIN_SQL + "SELECT * EXCLUDE (file_name) FROM decoded"

PROJECT_CONTRACT_SQL = INGEST_CHAIN_SQL + f"SELECT row_id, file_month,\n    {_typed()}\nFROM decoded"

CHECK_REQUIRED_COLUMNS_SQL = INGEST_CHAIN_SQL + \
    "SELECT file_month AS month, missing, len(missing) = 0 AS passed FROM stats"

CHECK_MIN_ROWS_SQL = INGEST_CHAIN_SQL + \
    "SELECT file_month AS month, rows, rows >= 100000 AS passed FROM stats"


def _per_measure(prefix: str, name: str) -> str:
    parts = [f"SELECT file_month AS month, '{m}' AS \"column\", {prefix}_{m} AS {name}, {prefix}_{m} = 0 AS passed "
             f"FROM stats WHERE list_contains(headers, '{m}')" for m in MEASURE_HEADERS]
    return INGEST_CHAIN_SQL + "\nUNION ALL\n".join(parts)


CHECK_NUMERIC_SQL = _per_measure("bad", "bad")

CHECK_NON_NEGATIVE_SQL = _per_measure("neg", "negatives")

CHECK_SINGLE_MONTH_SQL = INGEST_CHAIN_SQL + """
SELECT file_month AS month, mismatched, rows >= 1 AND mismatched = 0 AS passed
FROM stats WHERE list_contains(headers, 'MES')
"""

CHECK_LABEL_SHARE_SQL = INGEST_CHAIN_SQL + """
SELECT file_month AS month, blank_labels / nullif(rows, 0) AS blank_share,
       coalesce(blank_labels / nullif(rows, 0) > 0.10, false) AS warning
FROM stats WHERE list_contains(headers, 'MERCANCIA')
"""


def _report() -> str:
    parts = [
        "SELECT file_month AS month, 'required_columns' AS \"check\", NULL::VARCHAR AS \"column\", "
        "'error' AS severity, len(missing)::DOUBLE AS observed, len(missing) = 0 AS passed FROM p",
        "SELECT file_month, 'min_rows', NULL, 'error', rows::DOUBLE, rows >= 100000 FROM p",
    ]
    for prefix, check in (("bad", "numeric"), ("neg", "non_negative")):
        for m in MEASURE_HEADERS:
            has = f"list_contains(headers, '{m}')"
            parts.append(f"SELECT file_month, '{check}', '{m}', 'error', "
                         f"CASE WHEN {has} THEN {prefix}_{m}::DOUBLE END, "
                         f"CASE WHEN {has} THEN {prefix}_{m} = 0 END FROM p")
    parts.append("SELECT file_month, 'single_month', 'MES', 'error', "
                 "CASE WHEN list_contains(headers, 'MES') THEN mismatched::DOUBLE END, "
                 "CASE WHEN list_contains(headers, 'MES') THEN rows >= 1 AND mismatched = 0 END FROM p")
    parts.append("SELECT file_month, 'label_share', 'MERCANCIA', 'warning', "
                 "CASE WHEN list_contains(headers, 'MERCANCIA') THEN blank_labels / nullif(rows, 0) END, "
                 "CASE WHEN list_contains(headers, 'MERCANCIA') THEN NOT coalesce(blank_labels / nullif(rows, 0) > 0.10, false) END "
                 "FROM p")
    return INGEST_CHAIN_SQL + ", p AS (SELECT * FROM stats WHERE file_name IN (SELECT file_name FROM pending))\n" + \
        "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _report()

MONTHLY_INGEST_SQL = INGEST_CHAIN_SQL + """
SELECT month, file_name, rows,
  CASE WHEN failed_check IS NULL THEN 'written' ELSE 'failed' END AS status, failed_check, warning
FROM status WHERE file_name IN (SELECT file_name FROM pending)
"""

_QUALIFYING = f"""
, qualifying AS (
  SELECT row_id, {_typed()}
  FROM decoded
  WHERE file_name IN (SELECT file_name FROM status WHERE failed_check IS NULL
                      AND file_name IN (SELECT file_name FROM pending))
)
"""

# A streamed month is whole from half the rows of the largest accepted workbook.
_STREAM_CHAIN = INGEST_CHAIN_SQL.replace("rows < 100000", "rows < greatest(1, (SELECT max(rows) FROM stats) / 2)")

STREAMING_INGEST_SQL = _STREAM_CHAIN + _QUALIFYING + "SELECT * FROM qualifying"

UNION_MONTHS_SQL = _STREAM_CHAIN + _QUALIFYING + """
SELECT * FROM freight_extract UNION ALL SELECT * EXCLUDE (row_id) FROM qualifying
"""

WRITE_EXTRACTS_SQL = "SELECT month, count(*)::BIGINT AS rows FROM freight_extract GROUP BY month"

LOAD_EXTRACTS_SQL = """
SELECT *, make_date(month // 100, month % 100, 1) AS period FROM freight_extract
"""

AUDIT_CHAIN_SQL = r"""
WITH books AS (
  SELECT file_name, headers FROM workbook_files
  WHERE regexp_full_match(file_name, 'EstadisticasRNDC_.*\.xlsx') AND headers IS NOT NULL
),
first_book AS (SELECT headers AS first_headers FROM books ORDER BY file_name LIMIT 1),
counts AS (SELECT file_name, count(*) AS rows FROM workbook_rows GROUP BY file_name),
audit AS (
  SELECT b.file_name,
    regexp_replace(regexp_replace(b.file_name, '^EstadisticasRNDC_', ''), '\.xlsx$', '') AS label,
    coalesce(c.rows, 0)::BIGINT AS rows,
    len(b.headers)::INTEGER AS columns,
    list_sort(list_distinct(list_filter(f.first_headers, lambda h: NOT list_contains(b.headers, h)))) AS missing,
    list_sort(list_distinct(list_filter(b.headers, lambda h: NOT list_contains(f.first_headers, h)))) AS extra
  FROM books b CROSS JOIN first_book f LEFT JOIN counts c USING (file_name)
)
"""

WORKBOOK_AUDIT_SQL = AUDIT_CHAIN_SQL + "SELECT label, rows, columns, missing, extra FROM audit"

SCHEMA_DRIFT_SQL = AUDIT_CHAIN_SQL + \
    "SELECT label, missing, extra FROM audit WHERE len(missing) > 0 OR len(extra) > 0"

ROW_COUNT_PROFILE_SQL = AUDIT_CHAIN_SQL + """
SELECT min(rows) AS min_rows, arg_min(label, (rows, file_name)) AS min_label,
       max(rows) AS max_rows, arg_min(label, (-rows, file_name)) AS max_label,
       floor(median(rows))::BIGINT AS median_rows
FROM audit
"""
