"""Reference SQL (DuckDB dialect) shared by the per-query SQL constants.

The jobs themselves run on Spark. These statements restate what a job
returns in plain SQL over the raw tables (``stop_log``, ``route_summary``,
``note_lines``, ``word_pairs``, ``zone_pairs``), so tests can compare the two.
They are written independently of the Spark code: DuckDB's literal
``string_split`` and list lambdas instead of Spark's regex split and maps.
"""

from __future__ import annotations

from parcelflow.functions.text import WHITESPACE_CLASS

WS = WHITESPACE_CLASS


def strip_sql(expr: str) -> str:
    """SQL that removes white space at both ends of ``expr``."""
    return f"regexp_replace({expr}, '\\A{WS}+|{WS}+\\z', '', 'g')"


def int_sql(expr: str, dtype: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{WS}*[+-]?[0-9]+{WS}*') "
        f"THEN TRY_CAST({strip_sql(expr)} AS {dtype}) END"
    )


def decimal_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, "
        f"'{WS}*[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+){WS}*') "
        f"THEN TRY_CAST({strip_sql(expr)} AS DOUBLE) END"
    )


def date_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


def attribute_sql(name: str) -> str:
    """Raw text of the last kept token named ``name`` (null if absent)."""
    return (
        "list_extract(list_transform(list_filter(kept, lambda t: split_part(t, '=', 1) = "
        f"'{name}'), lambda t: substring(t, position('=' IN t) + 1)), -1)"
    )


_FIRST_NO_EQ = "list_position(list_transform(toks, lambda t: position('=' IN t) = 0), true)"

# Copies of a line are identical rows, so DISTINCT keeps one. sl_checked
# holds one row per line with its reason; sl_stops one row per stop of an
# accepted line with the raw texts of every known attribute; stops the typed
# stop columns.
STOPS_CTE = f"""
sl_lines AS (
  SELECT DISTINCT line_id, source_file, received_at, value FROM stop_log
),
sl_checked AS (
  SELECT line_id, source_file, received_at, value, s,
         CASE WHEN s = '' THEN 'blank'
              WHEN NOT (starts_with(s, '{{{{') AND ends_with(s, '}}}}')) THEN 'malformed'
         END AS reason
  FROM (SELECT *, {strip_sql('value')} AS s FROM sl_lines)
),
sl_pieces AS (
  SELECT line_id, source_file, received_at,
         string_split(substring(s, 3, length(s) - 4), '}}}}{{{{') AS pieces
  FROM sl_checked WHERE reason IS NULL
),
sl_raw AS (
  SELECT line_id, source_file, received_at,
         CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS stop_pos,
         unnest(pieces) AS piece
  FROM sl_pieces
),
sl_stops AS (
  SELECT line_id, source_file, received_at, stop_pos,
         CASE WHEN {_FIRST_NO_EQ} IS NULL THEN toks
              ELSE list_slice(toks, 1, {_FIRST_NO_EQ} - 1) END AS kept
  FROM (SELECT *, string_split(piece, '}}{{') AS toks FROM sl_raw)
),
sl_texts AS (
  SELECT line_id, source_file, received_at, stop_pos, kept,
         {attribute_sql('marsrutas')} AS t_route,
         {attribute_sql('sustojimo data')} AS t_date,
         {attribute_sql('geografine zona')} AS t_zone,
         {attribute_sql('sustojimo savaites diena')} AS t_weekday,
         {attribute_sql('siuntu skaicius')} AS t_parcels,
         {attribute_sql('sustojimo klientu skaicius')} AS t_customers,
         {attribute_sql('Masinos tipas')} AS t_vehicle,
         {attribute_sql('svoris')} AS t_weight
  FROM sl_stops
),
stops AS (
  SELECT line_id, source_file, received_at, stop_pos,
         {int_sql('t_route')} AS route,
         {date_sql('t_date')} AS stop_date,
         NULLIF(t_zone, '') AS zone_id,
         {int_sql('t_weekday', 'INTEGER')} AS weekday,
         {int_sql('t_parcels')} AS parcels,
         {int_sql('t_customers')} AS customers,
         NULLIF(t_vehicle, '') AS vehicle_type,
         {decimal_sql('t_weight')} AS weight
  FROM sl_texts
),
complete AS (
  SELECT * FROM stops
  WHERE route IS NOT NULL AND stop_date IS NOT NULL
    AND vehicle_type IS NOT NULL AND weight IS NOT NULL
),
weights_by_type AS (
  SELECT vehicle_type, route, stop_date, sum(weight) AS weight,
         CAST(count(*) AS BIGINT) AS n_stops
  FROM complete GROUP BY vehicle_type, route, stop_date
)"""


def _strip_int(col: str) -> str:
    s = strip_sql(col)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def _strip_decimal(col: str) -> str:
    s = strip_sql(col)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _strip_date(col: str) -> str:
    s = strip_sql(col)
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({s} AS DATE) END"
    )


# summary_typed: every route_summary row typed; costs: rows with a key.
SUMMARY_CTE = f"""
summary_typed AS (
  SELECT route AS raw_route, stop_date AS raw_date, total_cost AS raw_cost,
         {_strip_int('route')} AS route,
         {_strip_date('stop_date')} AS stop_date,
         {_strip_decimal('total_cost')} AS total_cost,
         {_strip_decimal('total_weight')} AS total_weight,
         {_strip_decimal('total_distance')} AS total_distance,
         {_strip_int('total_time')} AS total_time
  FROM route_summary
),
costs AS (
  SELECT route, stop_date, total_cost FROM summary_typed
  WHERE route IS NOT NULL AND stop_date IS NOT NULL
)"""

# Closed-form elastic-net fit from population moments (see
# parcelflow.operators.costs); expects columns n, mx, my, sx, sy, c.
FIT_SELECT = """
  n,
  CASE WHEN sx = 0 OR sy = 0 THEN 0.0
       ELSE sign(c) * greatest(abs(c) / sx - 0.24, 0.0) / (sx * (1 + 0.06 / sy)) END AS slope,
  my - (CASE WHEN sx = 0 OR sy = 0 THEN 0.0
       ELSE sign(c) * greatest(abs(c) / sx - 0.24, 0.0) / (sx * (1 + 0.06 / sy)) END) * mx
    AS intercept"""


def fit_sql(rows: str, by: str = "vehicle_type") -> str:
    """Per ``by``: n, slope, intercept, rmse, r2, x_min, x_max over ``rows``
    (columns weight and total_cost)."""
    return f"""
SELECT {by}, n, slope, intercept,
       sqrt(greatest(sy * sy - 2 * slope * c + slope * slope * sx * sx, 0.0)) AS rmse,
       CASE WHEN sy <> 0 THEN
         1 - greatest(sy * sy - 2 * slope * c + slope * slope * sx * sx, 0.0) / (sy * sy)
       END AS r2,
       x_min, x_max
FROM (
  SELECT {by}, sx, sy, c, x_min, x_max, {FIT_SELECT}
  FROM (
    SELECT {by}, CAST(count(*) AS BIGINT) AS n, avg(weight) AS mx, avg(total_cost) AS my,
           stddev_pop(weight) AS sx, stddev_pop(total_cost) AS sy,
           covar_pop(weight, total_cost) AS c, min(weight) AS x_min, max(weight) AS x_max
    FROM {rows} GROUP BY {by}
  )
)"""


def tokens_cte(table: str = "note_lines") -> str:
    """word_tokens: one row per white-space separated token of ``table``."""
    return f"""
word_tokens AS (
  SELECT line_id, word FROM (
    SELECT line_id, unnest(regexp_split_to_array(value, '{WS}+')) AS word FROM {table}
  ) WHERE word <> ''
)"""


def pairs_cte(table: str) -> str:
    """tab_pairs: stripped lines of ``table`` split at their first tab."""
    s = strip_sql("value")
    return f"""
tab_pairs AS (
  SELECT line_id, split_part(s, chr(9), 1) AS key,
         substring(s, position(chr(9) IN s) + 1) AS value
  FROM (SELECT line_id, {s} AS s FROM {table})
  WHERE position(chr(9) IN s) > 0
)"""
