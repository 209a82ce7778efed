"""Reference SQL (DuckDB dialect) stating what the log jobs return, over the input tables
registered as views under their names. Tests run it beside the Spark jobs and compare."""

from fleetspark.schema import LOG_FIELDS, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _field(i: int) -> str:
    x = f"string_split(line, ';')[{i + 1}]"
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) END"


def _long(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS BIGINT) "
            f"ELSE TRY_CAST(trunc({_dbl(c)}) AS BIGINT) END")


def _flag(c: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_dbl(c)}) AS INTEGER), 0)"


def _int(c: str) -> str:
    return f"TRY_CAST(trunc({_dbl(c)}) AS INTEGER)"


_PRESENT = " + ".join(f"(CASE WHEN {f} IS NULL THEN 0 ELSE 1 END)" for f in LOG_FIELDS)

RAW_LINES_SQL = (
    "SELECT source_file, CAST(line_no AS BIGINT) AS seq, "
    "CAST(len(string_split(line, ';')) AS INTEGER) AS n_fields, "
    + ", ".join(f"{_field(i)} AS {n}" for i, n in enumerate(LOG_FIELDS))
    + " FROM log_lines WHERE line <> ''"
)

SCAN_RAW_LOGS_SQL = RAW_LINES_SQL

FILTER_MIN_FIELDS_SQL = (
    f"SELECT source_file, seq, CAST({_PRESENT} AS INTEGER) AS n_present "
    f"FROM ({RAW_LINES_SQL}) r WHERE {_PRESENT} >= 5"
)

COERCE_NUMERIC_SQL = (
    f"SELECT source_file, seq, {_dbl('height')} AS height, {_long('ts_ms')} AS ts_ms, "
    f"{_dbl('latitude')} AS latitude, {_dbl('longitude')} AS longitude, {_dbl('speed')} AS speed "
    f"FROM ({RAW_LINES_SQL}) r"
)

COERCE_FLAGS_SQL = (
    f"SELECT source_file, seq, {_flag('loaded')} AS loaded, {_flag('onduty')} AS onduty "
    f"FROM ({RAW_LINES_SQL}) r"
)

FILTER_VALID_FIXES_SQL = (
    f"SELECT source_file, seq, latitude, longitude, ts_ms FROM ("
    f"SELECT source_file, seq, {_dbl('latitude')} AS latitude, {_dbl('longitude')} AS longitude, "
    f"{_long('ts_ms')} AS ts_ms FROM ({RAW_LINES_SQL}) r WHERE {_PRESENT} >= 5) t "
    f"WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND ts_ms > 0"
)

# Usable, typed rows of files without an over-wide line (listed or not).
_WIDE = f"SELECT DISTINCT source_file FROM ({RAW_LINES_SQL}) w WHERE n_fields > 8"
_TYPED = (
    f"SELECT source_file, seq, vehicle_id, {_dbl('height')} AS height, {_int('loaded')} AS loaded, "
    f"{_flag('onduty')} AS onduty, {_long('ts_ms')} AS ts_ms, {_dbl('latitude')} AS latitude, "
    f"{_dbl('longitude')} AS longitude, {_dbl('speed')} AS speed "
    f"FROM ({RAW_LINES_SQL}) r WHERE {_PRESENT} >= 5 AND source_file NOT IN ({_WIDE})"
)
_ORDER = "PARTITION BY source_file ORDER BY ts_ms ASC NULLS LAST, seq"
_NEIGH = (
    f"SELECT *, lag(onduty, 1) OVER (w) AS p1, lag(onduty, 2) OVER (w) AS p2, "
    f"lead(onduty, 1) OVER (w) AS n1, row_number() OVER (w) AS rn FROM ({_TYPED}) t "
    f"WINDOW w AS ({_ORDER})"
)
_KEEP_W2 = "(onduty = 1 OR (onduty = 0 AND (p1 = 1 OR n1 = 1)) OR (p1 = 0 AND p2 = 1))"
_KEEP_W3 = "(onduty = 1 OR (onduty = 0 AND (p1 = 1 OR n1 = 1)))"

ON_DUTY_PERIODS_SQL = (
    f"SELECT source_file, seq, onduty, ts_ms FROM ({_NEIGH}) n WHERE COALESCE({_KEEP_W2}, false)"
)
ON_DUTY_CONTEXT_SQL = (
    f"SELECT source_file, seq, onduty, ts_ms FROM ({_NEIGH}) n WHERE COALESCE({_KEEP_W3}, false)"
)
DUTY_TRANSITIONS_SQL = (
    f"SELECT source_file, seq, CASE WHEN onduty = 1 AND (p1 IS NULL OR p1 = 0) THEN 'start' "
    f"WHEN onduty = 0 AND p1 = 1 THEN 'end' END AS kind, ts_ms FROM ({_NEIGH}) n "
    f"WHERE (onduty = 1 AND (p1 IS NULL OR p1 = 0)) OR (onduty = 0 AND p1 = 1)"
)
DUTY_PERIOD_SPANS_SQL = (
    f"SELECT source_file, CAST(period AS INTEGER) AS period, "
    f"arg_min_null(seq, rn) AS start_seq, arg_max_null(seq, rn) AS end_seq, "
    f"arg_min_null(ts_ms, rn) AS start_ts_ms, arg_max_null(ts_ms, rn) AS end_ts_ms, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM ("
    f"SELECT *, sum(CASE WHEN onduty = 1 AND (p1 IS NULL OR p1 <> 1) THEN 1 ELSE 0 END) "
    f"OVER (PARTITION BY source_file ORDER BY rn) AS period FROM ({_NEIGH}) n) s "
    f"WHERE onduty = 1 GROUP BY source_file, period"
)

_FILES = (
    f"SELECT DISTINCT m.category, m.source_file FROM fleet_manifest m "
    f"WHERE m.source_file IN (SELECT source_file FROM log_files) "
    f"AND m.source_file NOT IN ({_WIDE})"
)
UNION_VEHICLE_LOGS_SQL = (
    f"SELECT f.category, n.source_file, n.seq, n.vehicle_id, n.height, n.loaded, n.onduty, "
    f"n.ts_ms, n.latitude, n.longitude, n.speed FROM ({_NEIGH}) n "
    f"JOIN ({_FILES}) f ON f.source_file = n.source_file WHERE COALESCE({_KEEP_W2}, false)"
)
CONSOLIDATE_FLEET_SQL = (
    f"SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY ts_ms ASC NULLS LAST, "
    f"source_file, seq) AS BIGINT) AS pos, source_file, seq, vehicle_id, height, loaded, onduty, "
    f"ts_ms, latitude, longitude, speed FROM ({UNION_VEHICLE_LOGS_SQL}) u"
)
SORT_BY_TIME_SQL = (
    f"SELECT category, pos, source_file, seq, ts_ms FROM ({CONSOLIDATE_FLEET_SQL}) c"
)
WRITE_CONSOLIDATED_SQL = (
    f"SELECT category, pos AS line, vehicle_id, height, loaded, onduty, ts_ms, latitude, "
    f"longitude, speed FROM ({CONSOLIDATE_FLEET_SQL}) c"
)
RETENTION_BY_FILE_SQL = (
    f"SELECT f.category, n.source_file, CAST(count(*) AS BIGINT) AS rows_in, "
    f"CAST(count(*) FILTER (WHERE COALESCE({_KEEP_W2}, false)) AS BIGINT) AS rows_kept, "
    f"100.0 * count(*) FILTER (WHERE COALESCE({_KEEP_W2}, false)) / count(*) AS pct_kept "
    f"FROM ({_NEIGH}) n JOIN ({_FILES}) f ON f.source_file = n.source_file "
    f"GROUP BY f.category, n.source_file"
)


def _fmt(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} < -62135596800000 OR {c} > 253402300799999 "
            f"THEN 'Invalid timestamp' ELSE strftime(make_timestamp(CAST(floor({c} / 1000.0) AS BIGINT) "
            f"* 1000000), '%Y-%m-%d %H:%M:%S') END")


CATEGORY_SUMMARY_SQL = (
    f"SELECT category, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files, "
    f"CAST(count(*) AS BIGINT) AS n_rows, 100.0 * count(*) FILTER (WHERE onduty = 1) / count(*) "
    f"AS onduty_pct, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, "
    f"{_fmt('min(ts_ms)')} AS first_time, {_fmt('max(ts_ms)')} AS last_time "
    f"FROM ({UNION_VEHICLE_LOGS_SQL}) u GROUP BY category"
)

SELECT_FLEET_FILES_SQL = (
    "SELECT source_file, category, CASE WHEN source_file IN (SELECT source_file FROM log_files) "
    "THEN 'present' ELSE 'missing' END AS status FROM (SELECT DISTINCT category, source_file "
    "FROM fleet_manifest) m UNION ALL SELECT DISTINCT source_file, CAST(NULL AS VARCHAR), "
    "'unlisted' FROM log_files WHERE source_file NOT IN (SELECT source_file FROM fleet_manifest)"
)

_ALL_LINES = (
    "SELECT source_file, CAST(len(string_split(line, ';')) AS INTEGER) AS n_fields, "
    + " + ".join(f"(CASE WHEN {_field(i)} IS NULL THEN 0 ELSE 1 END)" for i in range(8))
    + " AS n_present FROM log_lines"
)
QUARANTINE_BAD_FILES_SQL = (
    f"SELECT c.source_file, CASE WHEN max(a.n_fields) > 8 THEN 'too_many_fields' "
    f"WHEN count(a.source_file) = 0 THEN 'empty' "
    f"WHEN count(*) FILTER (WHERE a.n_present >= 5) = 0 THEN 'no_rows' END AS reason, "
    f"CAST(count(a.source_file) AS BIGINT) AS n_lines "
    f"FROM (SELECT DISTINCT source_file FROM fleet_manifest WHERE source_file IN "
    f"(SELECT source_file FROM log_files)) c LEFT JOIN ({_ALL_LINES}) a "
    f"ON a.source_file = c.source_file GROUP BY c.source_file "
    f"HAVING max(a.n_fields) > 8 OR count(a.source_file) = 0 "
    f"OR count(*) FILTER (WHERE a.n_present >= 5) = 0"
)

_STRICT_TYPED = (
    f"SELECT source_file, seq, vehicle_id, {_dbl('height')} AS height, {_flag('loaded')} AS loaded, "
    f"{_flag('onduty')} AS onduty, {_long('ts_ms')} AS ts_ms, {_dbl('latitude')} AS latitude, "
    f"{_dbl('longitude')} AS longitude, {_dbl('speed')} AS speed "
    f"FROM ({RAW_LINES_SQL}) r WHERE {_PRESENT} >= 5 AND source_file NOT IN ({_WIDE})"
)
CLEAN_STRICT_SQL = (
    f"SELECT f.category, n.source_file, n.seq, n.vehicle_id, n.height, n.loaded, n.onduty, n.ts_ms, "
    f"n.latitude, n.longitude, n.speed FROM (SELECT *, lag(onduty) OVER (w) AS p1, "
    f"lead(onduty) OVER (w) AS n1 FROM ({_STRICT_TYPED}) t WHERE latitude BETWEEN -90 AND 90 "
    f"AND longitude BETWEEN -180 AND 180 AND ts_ms > 0 WINDOW w AS ({_ORDER})) n "
    f"JOIN ({_FILES}) f ON f.source_file = n.source_file WHERE COALESCE({_KEEP_W3}, false)"
)

DUTY_GAP_REPORT_SQL = (
    f"SELECT source_file, before_ts AS start_ts_ms, ts AS end_ts_ms, ts - before_ts AS gap_ms, "
    f"before_seq AS start_seq, seq AS end_seq FROM (SELECT source_file, seq, ts, "
    f"lag(ts) OVER o AS before_ts, lag(seq) OVER o AS before_seq FROM ("
    f"SELECT source_file, seq, {_long('ts_ms')} AS ts FROM ({RAW_LINES_SQL}) r "
    f"WHERE {_PRESENT} >= 5 AND source_file NOT IN ("
    f"SELECT source_file FROM ({RAW_LINES_SQL}) w WHERE n_fields > 8)) t WHERE ts > 0 "
    f"WINDOW o AS (PARTITION BY source_file ORDER BY ts, seq)) g WHERE ts - before_ts > 30000"
)

_LIMITS = {"height": "{d} > 6.7", "loaded": "{d} NOT IN (0, 1)", "onduty": "{d} NOT IN (0, 1)",
           "ts_ms": "COALESCE({l} < 1, true)", "latitude": "abs({d}) > 90", "longitude": "abs({d}) > 180", "speed": "{d} > 20"}
SENSOR_FAULTS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{f}' AS field, count(*) AS n_lines, count(*) FILTER (WHERE {f} IS NULL) AS n_missing, "
    f"count(*) FILTER (WHERE NOT regexp_full_match({f}, '{_NUM}')) AS n_unreadable, count(*) FILTER (WHERE "
    f"regexp_full_match({f}, '{_NUM}') AND {test.format(d=f'({_dbl(f)})', l=f'({_long(f)})')}) AS n_impossible "
    f"FROM ({RAW_LINES_SQL}) r GROUP BY source_file" for f, test in _LIMITS.items())

# Between two times at which any vehicle's duty starts or ends, the number on duty is constant.
FLEET_DEMAND_SQL = (
    f"WITH r AS (SELECT *, row_number() OVER ({_ORDER}) - row_number() OVER (PARTITION BY source_file, onduty = 1 "
    f"ORDER BY ts_ms, seq) AS run FROM ({_TYPED}) t WHERE ts_ms > 0), "
    "p AS (SELECT f.category, min(ts_ms) AS a, max(ts_ms) AS b FROM r "
    f"JOIN ({_FILES}) f ON f.source_file = r.source_file WHERE onduty = 1 GROUP BY f.category, f.source_file, run), "
    "c AS (SELECT category, since, lead(since) OVER (PARTITION BY category ORDER BY since) AS til FROM "
    "(SELECT category, a AS since FROM p UNION SELECT category, b FROM p) u), "
    "n AS (SELECT c.category, since, til - since AS ms, count(*) AS n FROM c JOIN p ON p.category = c.category AND a <= since AND b > since "
    "GROUP BY ALL) "
    "SELECT category, n_vehicles, CAST(sum(ms) AS BIGINT) AS duration_ms, min(since) AS first_ts_ms FROM n, "
    "(SELECT unnest(range(1, (SELECT max(n) + 1 FROM n))) AS n_vehicles) k WHERE n >= n_vehicles GROUP BY ALL"
)
