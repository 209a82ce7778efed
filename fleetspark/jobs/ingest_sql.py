"""Reference SQL (DuckDB dialect) stating what the upload and stored-table jobs return.

The statements split lines on plain commas: they state the results for uploads without
quoted fields."""

from fleetspark.schema import NULL_TOKENS, UPLOAD_FIELDS, UPLOAD_HEADER

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_STATS = (
    "SELECT upload_id, count(*) AS n_lines, max(CASE WHEN line_no = 1 THEN line END) AS header, "
    "count(*) FILTER (WHERE line_no > 1 AND line <> '') AS n_rows FROM upload_lines "
    "GROUP BY upload_id"
)
_VERDICTS = (
    f"SELECT f.upload_id, f.file_name, f.arrived_at, CASE WHEN NOT ends_with(f.file_name, '.csv') "
    f"THEN 'not_csv' WHEN COALESCE(s.n_lines, 0) = 0 THEN 'empty' "
    f"WHEN NOT COALESCE(s.header = '{UPLOAD_HEADER}', false) THEN 'bad_header' "
    f"WHEN COALESCE(s.n_rows, 0) = 0 THEN 'empty' ELSE 'ok' END AS status, "
    f"CAST(COALESCE(s.n_rows, 0) AS BIGINT) AS n_rows "
    f"FROM upload_files f LEFT JOIN ({_STATS}) s ON s.upload_id = f.upload_id"
)
UPLOAD_VERDICTS_SQL = f"SELECT upload_id, file_name, status, n_rows FROM ({_VERDICTS}) v"
CHECK_EXTENSION_SQL = ("SELECT upload_id, file_name, ends_with(file_name, '.csv') AS passes "
                       "FROM upload_files")
CHECK_HEADER_SQL = (f"SELECT upload_id, header, COALESCE(header = '{UPLOAD_HEADER}', false) "
                    f"AS header_ok FROM ({_STATS}) s WHERE n_lines > 0")
CHECK_NOT_EMPTY_SQL = (
    f"SELECT f.upload_id, CAST(COALESCE(s.n_rows, 0) AS BIGINT) AS n_rows, "
    f"COALESCE(s.n_rows, 0) > 0 AS has_rows FROM upload_files f "
    f"LEFT JOIN ({_STATS}) s ON s.upload_id = f.upload_id"
)

_SPLIT = ", ".join(f"string_split(l.line, ',')[{i + 1}] AS {n}" for i, n in enumerate(UPLOAD_FIELDS))
_DATA = (
    f"SELECT l.upload_id, l.line_no, l.line, CAST(len(string_split(l.line, ',')) AS INTEGER) "
    f"AS n_fields, {_SPLIT} FROM upload_lines l WHERE l.line_no > 1 AND l.line <> ''"
)
SCAN_UPLOADS_SQL = (
    f"SELECT d.upload_id, d.line_no, d.n_fields, {', '.join('d.' + n for n in UPLOAD_FIELDS)} "
    f"FROM ({_DATA}) d JOIN upload_files f ON f.upload_id = d.upload_id "
    f"WHERE ends_with(f.file_name, '.csv')"
)
_OK_DATA = (
    f"SELECT d.*, v.arrived_at FROM ({_DATA}) d JOIN ({_VERDICTS}) v "
    f"ON v.upload_id = d.upload_id WHERE v.status = 'ok'"
)
_MISSING = "n_fields < 8 OR " + " OR ".join(f"{n} IS NULL OR {n} IN ({_TOKENS})"
                                              for n in UPLOAD_FIELDS)
_DEC_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def _dec(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_DEC_RE}') THEN "
            f"TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


def _bool(c: str) -> str:
    w = f"lower(trim({c}))"
    return (f"CASE WHEN {w} IN ('true', 't', 'yes', 'y', 'on', '1') THEN true "
            f"WHEN {w} IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END")


_TS_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?$"


def _ts(c: str) -> str:
    def g(i):
        return f"regexp_extract({c}, '{_TS_RE}', {i})"
    hh = f"CASE WHEN {g(4)} = '' THEN 0 ELSE CAST({g(5)} AS INTEGER) END"
    mi = f"CASE WHEN {g(4)} = '' THEN 0 ELSE CAST({g(6)} AS INTEGER) END"
    ss = f"CASE WHEN {g(4)} = '' THEN 0 ELSE CAST({g(7)} AS INTEGER) END"
    frac = f"CASE WHEN {g(8)} = '' THEN 0.0 ELSE CAST('0' || {g(8)} AS DOUBLE) END"
    return (f"CASE WHEN regexp_full_match({c}, '{_TS_RE}') AND {hh} < 24 AND {mi} < 60 AND {ss} < 60 "
            f"THEN try(make_timestamp(CAST({g(1)} AS BIGINT), CAST({g(2)} AS BIGINT), "
            f"CAST({g(3)} AS BIGINT), {hh}, {mi}, {ss} + {frac})) END")


_TYPED = {"ffid": "ffid", "height": _dec("height"), "loaded": _bool("loaded"),
          "onduty": _bool("onduty"), "timestamp": _ts("timeStamp"),
          "latitude": _dec("latitude"), "longitude": _dec("longitude"), "speed": _dec("speed")}
_BAD = " OR ".join(f"({e}) IS NULL" for e in _TYPED.values())
_REASON = (f"CASE WHEN {_MISSING} THEN 'missing_value' WHEN n_fields > 8 THEN 'bad_field_count' "
           f"WHEN {_BAD} THEN 'bad_value' END")
_CAST = (
    f"SELECT upload_id, line_no, arrived_at, line, reason, reason IS NULL AS accepted, "
    + ", ".join(f"CASE WHEN reason IS NULL THEN {e} END AS {k}" for k, e in _TYPED.items())
    + f" FROM (SELECT *, {_REASON} AS reason FROM ({_OK_DATA}) o) r"
)
_VALS = "ffid, height, loaded, onduty, timestamp, latitude, longitude, speed"
CAST_TYPED_ROWS_SQL = f"SELECT upload_id, line_no, accepted, reason, {_VALS} FROM ({_CAST}) c"
LAND_TEXT_ROWS_SQL = (
    f"SELECT upload_id, line_no, NOT ({_MISSING} OR n_fields > 8) AS accepted, "
    f"{', '.join(UPLOAD_FIELDS)} FROM ({_OK_DATA}) o"
)
_ACC = f"SELECT * FROM ({_CAST}) c WHERE accepted"
_FIRST = "min(struct_pack(a := arrived_at, u := upload_id, l := line_no))"
DEDUPE_ROWS_SQL = (
    f"SELECT f.u AS upload_id, f.l AS line_no, n_copies, {_VALS} FROM ("
    f"SELECT {_VALS}, {_FIRST} AS f, CAST(count(*) AS BIGINT) AS n_copies FROM ({_ACC}) a "
    f"GROUP BY {_VALS}) g"
)
_EQ = " AND ".join(f"s.{c} = a.{c}" for c in _VALS.split(", "))
_NEW = (f"SELECT * FROM ({_ACC}) a WHERE NOT EXISTS (SELECT 1 FROM stored_vehicle_data s "
        f"WHERE {_EQ})")
REJECT_STORED_DUPLICATES_SQL = f"SELECT upload_id, line_no, {_VALS} FROM ({_NEW}) n"
_FIRSTS = (f"SELECT f.a AS arrived_at, f.u AS upload_id, f.l AS line_no, {_VALS} FROM ("
           f"SELECT {_VALS}, {_FIRST} AS f FROM ({_NEW}) n GROUP BY {_VALS}) g")
_INSERTED = (
    f"SELECT CAST((SELECT COALESCE(max(id), 0) FROM stored_vehicle_data) + row_number() OVER "
    f"(ORDER BY arrived_at, upload_id, line_no) AS BIGINT) AS id, upload_id, line_no, {_VALS} "
    f"FROM ({_FIRSTS}) f"
)
ASSIGN_ROW_IDS_SQL = f"SELECT id, upload_id, line_no FROM ({_INSERTED}) i"
APPEND_VEHICLE_DATA_SQL = (
    f"SELECT id, {_VALS} FROM stored_vehicle_data UNION ALL SELECT id, {_VALS} FROM ({_INSERTED}) i"
)
_REJECTS = (
    f"SELECT upload_id, line_no, reason, line FROM ({_CAST}) c WHERE NOT accepted "
    f"UNION ALL SELECT upload_id, line_no, 'already_stored', line FROM ({_ACC}) a "
    f"WHERE EXISTS (SELECT 1 FROM stored_vehicle_data s WHERE {_EQ}) "
    f"UNION ALL SELECT n.upload_id, n.line_no, 'duplicate', n.line FROM ({_NEW}) n "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_FIRSTS}) f WHERE f.upload_id = n.upload_id "
    f"AND f.line_no = n.line_no)"
)
UPLOAD_REJECTS_SQL = _REJECTS
INGEST_BATCH_SQL = (
    f"SELECT v.upload_id, v.file_name, v.status, v.n_rows, "
    f"CAST(COALESCE(i.n, 0) AS BIGINT) AS n_inserted, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_rejected "
    f"FROM ({_VERDICTS}) v "
    f"LEFT JOIN (SELECT upload_id, count(*) AS n FROM ({_INSERTED}) x GROUP BY upload_id) i "
    f"ON i.upload_id = v.upload_id "
    f"LEFT JOIN (SELECT upload_id, count(*) AS n FROM ({_REJECTS}) y GROUP BY upload_id) r "
    f"ON r.upload_id = v.upload_id"
)
PURGE_VEHICLE_DATA_SQL = f"SELECT id, {_VALS} FROM stored_vehicle_data WHERE false"
PREVIEW_ROWS_SQL = f"SELECT id, {_VALS} FROM stored_vehicle_data ORDER BY id LIMIT 5"
_TXT = ", ".join(UPLOAD_FIELDS)
_TXT_OK = f"SELECT * FROM ({_OK_DATA}) o WHERE NOT ({_MISSING} OR n_fields > 8)"
INGEST_BATCH_TEXT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY f.a, f.u, f.l) AS BIGINT) AS id, f.u AS upload_id, "
    f"f.l AS line_no, {_TXT} FROM (SELECT {_TXT}, {_FIRST} AS f FROM ({_TXT_OK}) t "
    f"GROUP BY {_TXT}) g"
)
CLEAN_STORED_DATA_SQL = (
    f"SELECT id, {_VALS} FROM ({APPEND_VEHICLE_DATA_SQL}) a WINDOW w AS (PARTITION BY ffid ORDER BY timestamp, id) "
    "QUALIFY onduty OR COALESCE(lead(onduty) OVER w, false) OR COALESCE(lag(onduty) OVER w, false) "
    "OR COALESCE(lag(onduty, 2) OVER w, false)"
)
