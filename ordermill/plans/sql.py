"""Shared SQL prelude for the reports' DuckDB statements.

The prelude defines ``rec`` (distinct records), ``dec`` (key and value as
text, trimmed value) and ``parsed`` (``quantity`` per the quantity grammar,
``good`` flag) over a view named ``order_log``.  Each report's statement
appends its own CTEs and final SELECT.
"""

RECORDS_PRELUDE = r"""
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value
  FROM order_log
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", timestamp_type,
         decode(key) AS product, decode(value) AS raw_value,
         regexp_replace(decode(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM rec
), parsed AS (
  SELECT *,
         coalesce(regexp_full_match(trimmed,
           '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false) AS good,
         CASE WHEN regexp_full_match(trimmed,
           '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)') THEN
           CASE WHEN trimmed LIKE '%NaN' THEN 'NaN'::DOUBLE
                WHEN trimmed LIKE '%Infinity' THEN
                  CASE WHEN trimmed LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
                ELSE coalesce(try_cast(regexp_replace(trimmed, '[dDfF]$', '') AS DOUBLE),
                  CASE WHEN trimmed LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
           END
         END AS quantity
  FROM dec
)"""

# Kept records and final windows of the zero-grace rule for a window of
# {ms} milliseconds; expects the prelude above.
LATENESS_CTES = r"""
, cand AS (
  SELECT topic, "partition", "offset", "timestamp", product, quantity,
         "timestamp" - to_milliseconds(epoch_ms("timestamp") % {ms}) AS ws,
         "timestamp" - to_milliseconds(epoch_ms("timestamp") % {ms}) + to_milliseconds({ms}) AS we,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM parsed WHERE product IS NOT NULL AND good
), kept AS (
  SELECT * FROM cand WHERE st IS NULL OR we > st
), ptime AS (
  SELECT topic, "partition", max("timestamp") AS fst FROM kept GROUP BY ALL
), wins AS (
  SELECT k.topic, k."partition", product, ws AS window_start, we AS window_end,
         count(*) AS order_count, sum(quantity) AS quantity_sum,
         sum(quantity) / count(*) AS avg_quantity,
         we <= any_value(p.fst) AS closed
  FROM kept k JOIN ptime p USING (topic, "partition")
  GROUP BY k.topic, k."partition", product, ws, we
)"""


def java_double_sql(x: str) -> str:
    """DuckDB expression printing double ``x`` as the JVM does, with shortest digits.

    DuckDB's own cast already prints the shortest round-trip digits; this
    re-lays them out as ``d.dddE<n>`` outside ``[0.001, 10^7)``.
    """
    r = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({r}, 'e', 1)"
    exp = f"coalesce(try_cast(nullif(split_part({r}, 'e', 2), '') AS INTEGER), 0)"
    int_part = f"split_part({mant}, '.', 1)"
    digits = f"({int_part} || split_part({mant}, '.', 2))"
    lead = f"(length({digits}) - length(ltrim({digits}, '0')))"
    sig = f"coalesce(nullif(rtrim(ltrim({digits}, '0'), '0'), ''), '0')"
    e10 = f"(length({int_part}) + {exp} - {lead} - 1)"
    sci = (
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({sig}, 1) || '.' || "
        f"coalesce(nullif(substr({sig}, 2), ''), '0') || 'E' || CAST({e10} AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' "
        f"WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR) "
        f"ELSE {sci} END)"
    )
