"""Reference SQL (DuckDB dialect) stating what the serve-log jobs return.

Each constant is a complete query over views named after the tables
(``serve_log``, ``matches``, ``players`` ...).  They are written
independently of the Spark plans (window dedupe via QUALIFY, parsing via
``regexp_matches`` and ``TRY_CAST``, smoothing as a band join) and serve as
executable specifications in the test suite.
"""

from rallyscope.presets import CURRENT_WEIGHTS, LEGACY_WEIGHTS

# Shared pieces: latest version of each serve, typed and filtered.
_NUM = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _whole(c: str) -> str:
    n = _num(c)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) <= 2147483647 THEN CAST({n} AS INTEGER) END)"


LATEST_CTE = """
latest AS (
  SELECT * FROM serve_log
  QUALIFY row_number() OVER (PARTITION BY serve_id ORDER BY recorded_at DESC) = 1
)"""

TYPED_CTE = f"""
typed AS (
  SELECT serve_id, match_id, source_file,
         {_whole('server')} AS server,
         CASE WHEN replace(serve_type, '_', ' ') = 'Cut Spin' THEN 'Spin'
              ELSE replace(serve_type, '_', ' ') END AS serve_type,
         {_num('serve_speed')} AS serve_speed,
         {_whole('server_position')} AS server_position,
         {_whole('reciever_position')} AS reciever_position,
         pass_outcome, point_outcome, passer_position, passer_hands_arms, recorded_at
  FROM latest
)"""

CLEAN_CTE = """
clean AS (
  SELECT * FROM typed
  WHERE server IS NOT NULL AND server NOT IN (0, 99) AND serve_speed IS NOT NULL
)"""


def weights_case(col: str, weights: dict) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN CAST({float(v)!r} AS DOUBLE)"
                    for k, v in weights.items())
    return f"(CASE {arms} ELSE CAST(0 AS DOUBLE) END)"


CURRENT = CURRENT_WEIGHTS
LEGACY = LEGACY_WEIGHTS

SCORED_CTE = f"""
scored AS (
  SELECT *, {weights_case('pass_outcome', CURRENT)} AS point_probability FROM clean
)"""

PROFILE_CTE = """
profile AS (
  SELECT server, serve_speed, count(*) AS serves, avg(point_probability) AS avg_prob,
         avg(CASE WHEN point_probability = 0 THEN 1.0 ELSE 0.0 END) AS avg_err_perc,
         avg(CASE WHEN point_probability = 1 THEN 1.0 ELSE 0.0 END) AS avg_ace_perc
  FROM scored GROUP BY server, serve_speed
)"""


def grid_cte(profile: str = "profile", keys: str = "server", h: str = "7.0",
             name: str = "grid") -> str:
    """Grid per group, carrying the bandwidth expression as column h."""
    return f"""
{name}_bounds AS (
  SELECT {keys}, min(serve_speed) AS lo, max(serve_speed) AS hi, count(*) AS n,
         any_value({h}) AS h
  FROM {profile} GROUP BY {keys}
),
{name} AS (
  SELECT {keys}, CAST(j AS INTEGER) AS j, h,
         CASE WHEN j = n - 1 THEN hi ELSE lo + j * ((hi - lo) / (n - 1)) END AS serve_velocity
  FROM (SELECT *, unnest(range(0, n)) AS j FROM {name}_bounds) AS e
)"""


def curves_cte(profile: str = "profile", grid: str = "grid", keys=("server",),
               name: str = "curves") -> str:
    on = " AND ".join(f"g.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    sel = ", ".join(keys)
    return f"""
{name} AS (
  SELECT {sel}, j, serve_velocity,
         sum(w * avg_prob) / sum(w) AS point_prob,
         sum(w * avg_err_perc) / sum(w) AS error_perc,
         sum(w * avg_ace_perc) / sum(w) AS ace_perc
  FROM (
    SELECT g.*, p.avg_prob, p.avg_err_perc, p.avg_ace_perc,
           exp(-0.5 * pow((p.serve_speed - g.serve_velocity) / (0.3706506 * g.h), 2)) AS w
    FROM {grid} g LEFT JOIN {profile} p
      ON {on} AND abs(p.serve_speed - g.serve_velocity) <= 4.0 * (0.3706506 * g.h)
  ) AS joined
  GROUP BY {sel}, j, serve_velocity
)"""


def sig_text(expr: str, digits: int = 3) -> str:
    """Text of a number to ``digits`` significant digits, no trailing zeros."""
    d = f"({digits - 1} - CAST(floor(log10(abs({expr}))) AS INTEGER))"
    arms = " ".join(
        f"WHEN {d} = {k} THEN printf('%.{k}f', round_even(round(({expr}) * {10 ** k}, 6), 0)"
        f" / {10 ** k})" for k in range(10))
    whole = f"round_even(round(({expr}) / pow(10, -{d}), 6), 0) * pow(10, -{d})"
    text = f"(CASE {arms} WHEN {d} < 0 THEN printf('%.0f', {whole}) END)"
    stripped = (f"(CASE WHEN contains({text}, '.') THEN "
                f"regexp_replace(regexp_replace({text}, '0+$', ''), '\\.$', '') ELSE {text} END)")
    return f"(CASE WHEN ({expr}) = 0 THEN '0' ELSE {stripped} END)"


def label_sql(value: str, velocity: str) -> str:
    return f"{sig_text(value + ' * 100')} || '% at ' || {sig_text(velocity)} || ' km/h'"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _round_even(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(round_even(round(({expr}) * {scale}, 6), 0) / {scale})"


def best_two_sql(curves: str = "curves", keys: str = "server", second: bool = True) -> str:
    v1 = _round_even("max(CASE WHEN rn = 1 THEN serve_velocity END)", 0)
    v2 = _round_even("max(CASE WHEN rn = 2 THEN serve_velocity END)", 0)
    cols = [f"{v1} AS optimal_serve_velocity",
            _round_even("max(CASE WHEN rn = 1 THEN point_prob END)", 3) + " AS optimal_point_prob",
            f"'[' || CAST(CAST({v1} AS BIGINT) - 2 AS VARCHAR) || ', ' || "
            f"CAST(CAST({v1} AS BIGINT) + 2 AS VARCHAR) || ']' AS optimal_velocity_range"]
    if second:
        cols += [f"{v2} AS second_optimal_serve_velocity",
                 _round_even("max(CASE WHEN rn = 2 THEN point_prob END)", 3)
                 + " AS second_optimal_point_prob",
                 f"'[' || CAST(CAST({v2} AS BIGINT) - 2 AS VARCHAR) || ', ' || "
                 f"CAST(CAST({v2} AS BIGINT) + 2 AS VARCHAR) || ']' AS second_optimal_velocity_range"]
    return f"""
SELECT {keys}, {', '.join(cols)}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys}
                               ORDER BY round(point_prob, 12) DESC NULLS LAST,
                                        serve_velocity ASC) AS rn
  FROM {curves}
) AS r
WHERE rn <= 2
GROUP BY {keys}"""


BASE = [LATEST_CTE, TYPED_CTE, CLEAN_CTE, SCORED_CTE, PROFILE_CTE]

LATEST_SERVES_SQL = _with(LATEST_CTE) + "\nSELECT * FROM latest"

CLEAN_SERVES_SQL = _with(LATEST_CTE, TYPED_CTE, CLEAN_CTE) + """
SELECT serve_id, match_id, server, serve_type, serve_speed, server_position,
       reciever_position, pass_outcome, point_outcome, passer_position,
       passer_hands_arms, recorded_at
FROM clean"""

QUARANTINE_SERVES_SQL = _with(LATEST_CTE) + f"""
SELECT serve_id, reason, server, serve_speed FROM (
  SELECT serve_id, server, serve_speed,
         CASE WHEN {_whole('server')} IS NULL THEN 'bad_server'
              WHEN {_whole('server')} IN (0, 99) THEN 'excluded_server'
              WHEN {_num('serve_speed')} IS NULL THEN 'bad_speed' END AS reason
  FROM latest) AS q
WHERE reason IS NOT NULL"""

SCORE_SERVES_SQL = _with(*BASE[:4]) + """
SELECT serve_id, server, serve_speed, point_probability FROM scored"""

COUNT_BY_SERVE_TYPE_SQL = _with(*BASE[:3]) + """
SELECT serve_type, count(*) AS counts FROM clean GROUP BY serve_type"""

ERROR_RATE_BY_TYPE_SQL = _with(*BASE[:3]) + """
SELECT server, serve_type, count(*) AS n,
       CASE WHEN count(pass_outcome) = count(*)
            THEN sum(CASE WHEN pass_outcome = 'E' THEN 1 ELSE 0 END) / count(*) END AS error_perc
FROM clean GROUP BY server, serve_type"""

MAIN_SERVE_TYPE_SQL = _with(*BASE[:3]) + """
SELECT server, serve_type, n FROM (
  SELECT server, serve_type, count(*) AS n,
         max(count(*)) OVER (PARTITION BY server) AS top
  FROM clean GROUP BY server, serve_type) AS c
WHERE n = top"""

MAIN_TYPE_SERVES_SQL = _with(*BASE[:3]) + """
, counts AS (SELECT server, serve_type, count(*) AS n FROM clean GROUP BY ALL)
SELECT c.serve_id, c.server, c.serve_type, c.serve_speed, c.pass_outcome
FROM clean c
WHERE EXISTS (
  SELECT 1 FROM counts k
  WHERE k.server = c.server AND k.serve_type IS NOT DISTINCT FROM c.serve_type
    AND k.n = (SELECT max(n) FROM counts m WHERE m.server = c.server))"""

EARN_RATE_BY_POSITION_SQL = _with(*BASE[:3]) + """
SELECT server, passer_position, count(*) AS serves,
       CASE WHEN count(point_outcome) = count(*)
            THEN sum(CASE WHEN point_outcome THEN 1 ELSE 0 END) / count(*) END AS earn_percentage
FROM clean WHERE passer_position IS NOT NULL GROUP BY server, passer_position"""

COUNT_BY_POSITION_SQL = _with(*BASE[:3]) + """
SELECT server, passer_position, count(*) AS count FROM clean GROUP BY server, passer_position"""

_SERVE_LOG_COLUMNS = [
    "serve_id", "match_id", "source_file", "source_row", "date", "server", "serve_type",
    "serve_speed", "server_position", "reciever_position", "pass_outcome", "point_outcome",
    "passer_position", "passer_hands_arms", "note", "recorded_at",
]

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS distinct_values "
    f"FROM serve_log" for c in _SERVE_LOG_COLUMNS)

SERVE_OUTCOME_MIX_SQL = _with(*BASE[:3]) + """
SELECT server, outcome, count(*) AS serves,
       count(*) / sum(count(*)) OVER (PARTITION BY server) AS share
FROM (SELECT server, CASE WHEN pass_outcome IN ('0','1','2','3','4','E') THEN pass_outcome
                          ELSE 'other' END AS outcome FROM clean) AS o
GROUP BY server, outcome"""

SERVE_TYPE_LABELS_SQL = """
SELECT serve_type AS raw_serve_type,
       CASE WHEN replace(serve_type, '_', ' ') = 'Cut Spin' THEN 'Spin'
            ELSE replace(serve_type, '_', ' ') END AS label,
       count(*) AS rows
FROM serve_log WHERE serve_type IS NOT NULL GROUP BY serve_type"""

SERVE_DATES_SQL = _with(LATEST_CTE) + f"""
SELECT serve_id, serve_date,
       CAST(date_diff('day', serve_date, CAST(recorded_at AS DATE)) AS INTEGER) AS days_late
FROM (SELECT serve_id, recorded_at,
             CAST(DATE '1899-12-30' + CAST(trunc({_num('date')}) AS INTEGER) AS DATE) AS serve_date
      FROM latest) AS d"""

VALIDATE_SERVE_LOG_SQL = _with(LATEST_CTE) + f"""
SELECT column_name, rows, failed, failed / rows AS failed_share FROM (
  SELECT 'server' AS column_name, count(*) AS rows,
         count(*) FILTER (WHERE {_whole('server')} IS NULL) AS failed FROM latest
  UNION ALL SELECT 'serve_speed', count(*), count(*) FILTER (WHERE {_num('serve_speed')} IS NULL) FROM latest
  UNION ALL SELECT 'server_position', count(*), count(*) FILTER (WHERE {_whole('server_position')} IS NULL) FROM latest
  UNION ALL SELECT 'reciever_position', count(*), count(*) FILTER (WHERE {_whole('reciever_position')} IS NULL) FROM latest
  UNION ALL SELECT 'date', count(*), count(*) FILTER (WHERE {_num('date')} IS NULL) FROM latest
  UNION ALL SELECT 'pass_outcome', count(*),
         count(*) FILTER (WHERE pass_outcome IS NULL OR pass_outcome NOT IN ('0','1','2','3','4','E')) FROM latest
  UNION ALL SELECT 'point_outcome', count(*), count(*) FILTER (WHERE point_outcome IS NULL) FROM latest
) AS v"""

UPLOAD_QUALITY_REPORT_SQL = _with(LATEST_CTE) + f"""
, rejected AS (
  SELECT source_file, count(DISTINCT serve_id) AS rejected_serves FROM serve_log
  WHERE serve_id IN (
    SELECT serve_id FROM latest WHERE {_whole('server')} IS NULL OR {_whole('server')} IN (0, 99)
                                   OR {_num('serve_speed')} IS NULL)
  GROUP BY source_file
), files AS (
  SELECT source_file, count(*) AS rows,
         count(*) - count(DISTINCT (serve_id, recorded_at)) AS repeated_rows
  FROM serve_log GROUP BY source_file
), corrected AS (
  SELECT source_file, count(*) AS corrected_serves FROM (
    SELECT source_file, serve_id FROM serve_log GROUP BY source_file, serve_id
    HAVING count(DISTINCT recorded_at) > 1) AS c
  GROUP BY source_file
)
SELECT f.source_file, f.rows, f.repeated_rows,
       coalesce(c.corrected_serves, 0) AS corrected_serves,
       coalesce(r.rejected_serves, 0) AS rejected_serves
FROM files f LEFT JOIN corrected c USING (source_file) LEFT JOIN rejected r USING (source_file)"""

PLAYER_MATCH_SUMMARY_SQL = _with(*BASE[:4]) + """
SELECT s.match_id, s.server, m.match_date, m.opponent, count(*) AS serves,
       avg(point_probability) AS avg_prob,
       avg(CASE WHEN point_probability = 0 THEN 1.0 ELSE 0.0 END) AS err_perc,
       avg(CASE WHEN point_probability = 1 THEN 1.0 ELSE 0.0 END) AS ace_perc
FROM scored s LEFT JOIN matches m ON m.match_id = s.match_id
GROUP BY s.match_id, s.server, m.match_date, m.opponent"""

SLICE_RATE_CUBE_SQL = _with(*BASE[:4]) + """
SELECT server, serve_type, server_position, reciever_position, count(*) AS serves,
       avg(point_probability) AS avg_prob,
       avg(CASE WHEN point_probability = 0 THEN 1.0 ELSE 0.0 END) AS err_perc,
       avg(CASE WHEN point_probability = 1 THEN 1.0 ELSE 0.0 END) AS ace_perc
FROM scored GROUP BY ALL"""

PLAYER_SPEED_PROFILE_SQL = _with(*BASE) + "\nSELECT * FROM profile"

SMOOTHING_GRID_SQL = _with(*BASE, grid_cte()) + """
SELECT server, j, serve_velocity FROM grid"""

PLAYER_SPEED_CURVES_SQL = _with(*BASE, grid_cte(), curves_cte()) + """
SELECT server, serve_velocity, point_prob, error_perc, ace_perc FROM curves"""

OPTIMAL_SERVE_SPEED_SQL = _with(*BASE, grid_cte(), curves_cte()) + best_two_sql()

TOP_CURVE_POINTS_SQL = _with(*BASE, grid_cte(), curves_cte()) + """
SELECT server, serve_velocity, point_prob, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY server ORDER BY round(point_prob, 12) DESC NULLS LAST) AS rk
  FROM curves) AS r
WHERE rk <= 2"""

RANKED_CURVE_ROWS_SQL = _with(*BASE, grid_cte(), curves_cte()) + """
, top AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY server ORDER BY round(point_prob, 12) DESC NULLS LAST) AS rk
    FROM curves) AS r WHERE rk <= 2
)
SELECT server, serve_velocity, CAST(pos AS INTEGER) AS position,
       CASE WHEN pos % 2 = 1 THEN 'best' ELSE 'second' END AS slot
FROM (SELECT *, row_number() OVER (PARTITION BY server
                                   ORDER BY round(point_prob, 12) DESC NULLS LAST, serve_velocity) AS pos
      FROM top) AS t"""


def peaks_sql(curves: str, keys: str, value: str = "point_prob") -> str:
    """Local maxima over a centred 5-point window, as a correlated definition."""
    return f"""
SELECT c.* FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY serve_velocity) AS pos,
         count(*) OVER (PARTITION BY {keys}) AS cnt,
         round({value}, 12) AS v
  FROM {curves} WHERE {value} IS NOT NULL) AS c
WHERE c.pos > 2 AND c.pos <= c.cnt - 2
  AND c.v >= (SELECT max(round(o.{value}, 12)) FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY serve_velocity) AS pos
                FROM {curves} WHERE {value} IS NOT NULL) AS o
              WHERE o.{keys} = c.{keys} AND o.pos BETWEEN c.pos - 2 AND c.pos + 2)
  AND c.v >= (SELECT min(round(o.{value}, 12)) + 0.01 * (max(round(o.{value}, 12))
                                                         - min(round(o.{value}, 12)))
              FROM {curves} o WHERE o.{keys} = c.{keys} AND o.{value} IS NOT NULL)"""


EARN_CURVE_PEAKS_SQL = (_with(*BASE, grid_cte(), curves_cte())
                        + "\nSELECT server, serve_velocity, point_prob FROM ("
                        + peaks_sql("curves", "server") + ") AS p")

NESTED_CURVES_SQL = _with(*BASE, grid_cte(), curves_cte()) + """
SELECT server, list(serve_velocity ORDER BY serve_velocity) AS curve_x,
       list(point_prob ORDER BY serve_velocity) AS curve_y
FROM curves GROUP BY server"""

SORTED_SPEED_PROFILE_SQL = _with(*BASE) + """
SELECT row_number() OVER (ORDER BY server, serve_speed) AS row_order, server, serve_speed, avg_prob
FROM profile"""

APPROX_SPEED_QUANTILES_SQL = None  # approximate by definition; checked by rank bounds

ROSTER_OPTIMAL_SPEEDS_SQL = _with(*BASE, grid_cte(), curves_cte(),
                                  "best AS (" + best_two_sql(second=False) + ")") + """
SELECT b.server, p.display_name, p.role, b.optimal_serve_velocity, b.optimal_point_prob,
       b.optimal_velocity_range
FROM best b LEFT JOIN players p ON p.roster_number = b.server"""


def _report_base() -> list[str]:
    scored = f"""
scored AS (
  SELECT *, {weights_case('pass_outcome', LEGACY)} AS point_probability FROM clean
)"""
    return [LATEST_CTE, TYPED_CTE, CLEAN_CTE, scored, PROFILE_CTE]


_LONG = """
long AS (
  SELECT server, serve_velocity, 'point_prob' AS perc_type, 'Earn Percentage' AS series_label,
         point_prob AS percentage FROM curves
  UNION ALL SELECT server, serve_velocity, 'error_perc', 'Error Percentage', error_perc FROM curves
  UNION ALL SELECT server, serve_velocity, 'ace_perc', 'Ace Percentage', ace_perc FROM curves
)"""

CURVES_WIDE_SQL = _with(*_report_base(), grid_cte(h="5.0"), curves_cte()) + """
SELECT server, serve_velocity, point_prob, error_perc, ace_perc FROM curves"""

OPTIMAL_SPEED_BY_TYPE_SQL = _with(
    *BASE[:4],
    """
profile AS (
  SELECT server, serve_type, serve_speed, count(*) AS serves, avg(point_probability) AS avg_prob,
         avg(CASE WHEN point_probability = 0 THEN 1.0 ELSE 0.0 END) AS avg_err_perc,
         avg(CASE WHEN point_probability = 1 THEN 1.0 ELSE 0.0 END) AS avg_ace_perc
  FROM scored GROUP BY server, serve_type, serve_speed
)""",
    grid_cte(keys="server, serve_type"),
    curves_cte(keys=("server", "serve_type")),
    "best AS (" + best_two_sql(keys="server, serve_type", second=False) + ")",
    "sizes AS (SELECT server, serve_type, count(*) AS serves FROM clean GROUP BY ALL)") + """
SELECT b.server, b.serve_type, s.serves, b.optimal_serve_velocity, b.optimal_point_prob,
       b.optimal_velocity_range
FROM best b JOIN sizes s ON s.server = b.server AND s.serve_type IS NOT DISTINCT FROM b.serve_type"""

OPTIMAL_SPEED_MAIN_TYPE_SQL = _with(
    LATEST_CTE, TYPED_CTE, CLEAN_CTE,
    """
kept AS (
  SELECT * FROM clean c WHERE server NOT IN (4, 19)
    AND EXISTS (
      SELECT 1 FROM (
        SELECT server, serve_type, count(*) AS n,
               max(count(*)) OVER (PARTITION BY server) AS top
        FROM clean WHERE server NOT IN (4, 19) GROUP BY server, serve_type) AS m
      WHERE m.n = m.top AND m.server = c.server
        AND m.serve_type IS NOT DISTINCT FROM c.serve_type)
)""",
    f"""
scored AS (
  SELECT *, {weights_case('pass_outcome', LEGACY)} AS point_probability FROM kept
)""",
    PROFILE_CTE, grid_cte(h="5.0"), curves_cte()) + best_two_sql()

PLAYER_CURVES_LONG_SQL = _with(*_report_base(), grid_cte(h="5.0"), curves_cte(), _LONG,
                               "peaks AS (" + peaks_sql("curves", "server") + ")") + """
SELECT l.server, l.serve_velocity, l.perc_type, l.series_label, l.percentage,
       (p.server IS NOT NULL) AS is_peak,
       CASE WHEN p.server IS NOT NULL THEN
            {label} END AS peak_label
FROM long l LEFT JOIN peaks p
  ON l.perc_type = 'point_prob' AND p.server = l.server AND p.serve_velocity = l.serve_velocity
""".replace("{label}", label_sql("l.percentage", "l.serve_velocity"))
