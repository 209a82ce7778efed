"""Reference SQL (DuckDB dialect) stating what the reading and feature jobs return."""

_FK = ("SELECT reading_id, vehicle_id, height, loaded, ts_ms, latitude, longitude, speed "
       "FROM duty_readings WHERE category = 'forklifts' AND vehicle_id IS NOT NULL")
_W = "PARTITION BY vehicle_id ORDER BY ts_ms ASC NULLS LAST, reading_id"
_FILL = "CASE WHEN loaded = 0 AND p = 1 AND n = 1 THEN 1 ELSE loaded END"
_SPIKE = "CASE WHEN loaded = 1 AND p = 0 AND n = 0 THEN 0 ELSE loaded END"


def _nb(src: str, order: str) -> str:
    return (f"SELECT *, lag(loaded) OVER w AS p, lead(loaded) OVER w AS n "
            f"FROM ({src}) s WINDOW w AS ({order})")


FILL_LABEL_GAPS_SQL = (
    f"SELECT reading_id, vehicle_id, {_FILL} AS loaded, "
    f"COALESCE(loaded = 0 AND p = 1 AND n = 1, false) AS filled FROM ({_nb(_FK, _W)}) t"
)
DROP_LABEL_SPIKES_SQL = (
    f"SELECT reading_id, vehicle_id, {_SPIKE} AS loaded, "
    f"COALESCE(loaded = 1 AND p = 0 AND n = 0, false) AS dropped FROM ({_nb(_FK, _W)}) t"
)
_ALL_FK = ("SELECT reading_id, vehicle_id, height, loaded, ts_ms, latitude, longitude, speed "
           "FROM duty_readings WHERE category = 'forklifts'")
FILL_LABEL_GAPS_GLOBAL_SQL = (
    f"SELECT reading_id, {_FILL} AS loaded, COALESCE(loaded = 0 AND p = 1 AND n = 1, false) "
    f"AS filled FROM ({_nb(_ALL_FK, 'ORDER BY reading_id')}) t"
)


def _runs(src: str) -> str:
    a = (f"SELECT *, lag(loaded) OVER w AS p, row_number() OVER w AS rn FROM ({src}) s "
         f"WINDOW w AS ({_W})")
    b = (f"SELECT *, sum(CASE WHEN p IS NOT NULL AND p = loaded THEN 0 ELSE 1 END) "
         f"OVER (PARTITION BY vehicle_id ORDER BY rn) AS run_id FROM ({a}) a")
    return (f"SELECT *, count(*) OVER (PARTITION BY vehicle_id, run_id) AS run_len "
            f"FROM ({b}) b")


LABEL_RUN_IDS_SQL = (
    f"SELECT reading_id, vehicle_id, loaded, CAST(run_id AS BIGINT) AS run_id, "
    f"CAST(run_len AS BIGINT) AS run_len FROM ({_runs(_FK)}) r"
)
LABEL_RUN_SUMMARY_SQL = (
    f"SELECT vehicle_id, CAST(run_id AS BIGINT) AS run_id, min(loaded) AS loaded, "
    f"CAST(count(*) AS BIGINT) AS n_rows, arg_min(reading_id, rn) AS first_reading_id, "
    f"arg_max(reading_id, rn) AS last_reading_id FROM ({_runs(_FK)}) r GROUP BY vehicle_id, run_id"
)
FILTER_SHORT_RUNS_SQL = (
    f"SELECT reading_id, vehicle_id, loaded FROM ({_runs(_FK)}) r "
    f"WHERE loaded IS NOT NULL AND run_len >= 3"
)
SORT_BY_VEHICLE_TIME_SQL = (
    "SELECT reading_id, CAST(row_number() OVER (ORDER BY vehicle_id ASC NULLS LAST, "
    "ts_ms ASC NULLS LAST, reading_id) AS BIGINT) AS pos FROM duty_readings "
    "WHERE category = 'forklifts'"
)

_DLAT = "COALESCE(latitude - lag(latitude) OVER w, 0.0)"
_DLON = "COALESCE(longitude - lag(longitude) OVER w, 0.0)"


def _motion(src: str, rolling_order: str) -> str:
    return (
        f"SELECT *, {_DLAT} AS dlat, {_DLON} AS dlon, "
        f"CASE WHEN row_number() OVER w = 1 THEN NULL "
        f"ELSE COALESCE(height - lag(height) OVER w, 0.0) END AS height_diff, "
        f"avg(speed) OVER (r ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS speed_rolling, "
        f"avg(height) OVER (r ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS height_rolling "
        f"FROM ({src}) s WINDOW w AS ({_W}), r AS ({rolling_order})"
    )


_DIR = ("(CASE WHEN dlon > 0 THEN 'E' WHEN dlon < 0 THEN 'W' ELSE '' END || "
        "CASE WHEN dlat > 0 THEN 'N' WHEN dlat < 0 THEN 'S' ELSE '' END)")
_ANGLE = "degrees(atan2(dlat, dlon))"
_MOTION = _motion(_FK, _W)

COORDINATE_DELTAS_SQL = f"SELECT reading_id, dlat, dlon FROM ({_MOTION}) m"
COMPASS_DIRECTION_SQL = f"SELECT reading_id, {_DIR} AS direction FROM ({_MOTION}) m"
MOVEMENT_ANGLE_SQL = f"SELECT reading_id, {_ANGLE} AS angle FROM ({_MOTION}) m"
HEIGHT_DELTA_SQL = f"SELECT reading_id, height_diff FROM ({_MOTION}) m"
ROLLING_MEANS_SQL = f"SELECT reading_id, speed_rolling, height_rolling FROM ({_MOTION}) m"
_GLOBAL_ORDER = "ORDER BY vehicle_id, ts_ms ASC NULLS LAST, reading_id"
ROLLING_MEANS_GLOBAL_SQL = (
    f"SELECT reading_id, speed_rolling, height_rolling FROM ({_motion(_FK, _GLOBAL_ORDER)}) m"
)
CLIP_OUTLIERS_SQL = (
    "SELECT reading_id, CASE WHEN height > 6.7 THEN 6.7 ELSE height END AS height, "
    "CASE WHEN speed > 20.0 THEN 20.0 ELSE speed END AS speed FROM duty_readings"
)
_TS = "make_timestamp(ts_ms * 1000)"
TIME_FEATURES_SQL = (
    f"SELECT reading_id, {_TS} AS ts, CAST(hour({_TS}) AS INTEGER) AS hour, "
    f"CAST(minute({_TS}) AS INTEGER) AS minute, CAST(second({_TS}) AS INTEGER) AS second, "
    f"CAST(isodow({_TS}) - 1 AS INTEGER) AS weekday FROM duty_readings"
)
FORMAT_TIMESTAMP_SQL = (
    "SELECT reading_id, CASE WHEN ts_ms IS NULL OR ts_ms < -62135596800000 "
    "OR ts_ms > 253402300799999 THEN 'Invalid timestamp' ELSE "
    "strftime(make_timestamp(CAST(floor(ts_ms / 1000.0) AS BIGINT) * 1000000), "
    "'%Y-%m-%d %H:%M:%S') END AS ts_text FROM duty_readings"
)


def _features(filled_src: str, rolling_order: str) -> str:
    runs = _runs(filled_src)
    kept = (f"SELECT reading_id, vehicle_id, height, loaded, ts_ms, latitude, longitude, speed "
            f"FROM ({runs}) r WHERE loaded IS NOT NULL AND run_len >= 3")
    m = _motion(kept, rolling_order)
    return (
        f"SELECT reading_id, vehicle_id, loaded, CASE WHEN height > 6.7 THEN 6.7 ELSE height END "
        f"AS height, CASE WHEN speed > 20.0 THEN 20.0 ELSE speed END AS speed, latitude, "
        f"longitude, ts_ms, {_DIR} AS direction, {_ANGLE} AS angle, height_diff, speed_rolling, "
        f"height_rolling, CAST(hour({_TS}) AS INTEGER) AS hour, "
        f"CAST(minute({_TS}) AS INTEGER) AS minute, CAST(second({_TS}) AS INTEGER) AS second, "
        f"CAST(isodow({_TS}) - 1 AS INTEGER) AS weekday FROM ({m}) m"
    )


_FILLED_FK = (f"SELECT reading_id, vehicle_id, height, {_FILL} AS loaded, ts_ms, latitude, "
              f"longitude, speed FROM ({_nb(_FK, _W)}) t")
_FILLED_GLOBAL = (f"SELECT reading_id, vehicle_id, height, {_FILL} AS loaded, ts_ms, latitude, "
                  f"longitude, speed FROM ({_nb(_ALL_FK, 'ORDER BY reading_id')}) t "
                  f"WHERE vehicle_id IS NOT NULL")
BUILD_FEATURES_SQL = _features(_FILLED_FK, _W)
BUILD_FEATURES_GLOBAL_SQL = _features(_FILLED_GLOBAL, _GLOBAL_ORDER)
SELECT_MODEL_COLUMNS_SQL = (
    f"SELECT reading_id, loaded AS label, vehicle_id, direction, latitude, longitude, hour, "
    f"minute, speed, height, weekday, angle, height_diff, speed_rolling, height_rolling "
    f"FROM ({BUILD_FEATURES_SQL}) f"
)

_STEP = (
    "CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
    "AND pla BETWEEN -90 AND 90 AND plo BETWEEN -180 AND 180 THEN 2 * 6371008.8 * asin(sqrt(least("
    "1.0, pow(sin((radians(latitude) - radians(pla)) / 2), 2) + cos(radians(pla)) * "
    "cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plo)) / 2), 2)))) END"
)
VEHICLE_DAILY_SUMMARY_SQL = (
    f"SELECT vehicle_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, "
    f"CAST(count(*) AS BIGINT) AS n_readings, 100.0 * count(*) FILTER (WHERE onduty = 1) / count(*) "
    f"AS onduty_pct, 100.0 * count(*) FILTER (WHERE loaded = 1) / count(loaded) AS loaded_pct, "
    f"COALESCE(sum({_STEP}), 0.0) AS moved_m FROM (SELECT *, lag(latitude) OVER w AS pla, "
    f"lag(longitude) OVER w AS plo FROM duty_readings WHERE vehicle_id IS NOT NULL "
    f"WINDOW w AS ({_W})) t WHERE ts_ms IS NOT NULL GROUP BY vehicle_id, day"
)

_FIX = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
LOAD_TRIPS_SQL = (
    "WITH r AS (SELECT *, COALESCE(loaded = 1 AND lag(loaded) OVER w IS DISTINCT FROM 1, false) AS begins "
    f"FROM ({BUILD_FEATURES_SQL}) f WHERE ts_ms > 0 WINDOW w AS ({_W})), "
    f"t AS (SELECT *, sum(CAST(begins AS BIGINT)) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS trip, "
    f"row_number() OVER ({_W}) AS place FROM r), "
    "x AS (SELECT vehicle_id, trip, place, latitude AS la, longitude AS lo, lag(latitude) OVER v AS pla, "
    f"lag(longitude) OVER v AS plo FROM t WHERE loaded = 1 AND {_FIX} "
    "WINDOW v AS (PARTITION BY vehicle_id, trip ORDER BY place)), "
    "d AS (SELECT vehicle_id, trip, arg_min(la, place) AS a, arg_min(lo, place) AS b, arg_max(la, place) AS c, "
    "arg_max(lo, place) AS e, COALESCE(sum(2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(la) - radians(pla)) / 2), 2) "
    "+ cos(radians(pla)) * cos(radians(la)) * pow(sin((radians(lo) - radians(plo)) / 2), 2))))) "
    "FILTER (WHERE pla IS NOT NULL), 0.0) AS m FROM x GROUP BY ALL) "
    "SELECT g.vehicle_id, CAST(g.trip AS BIGINT) AS trip, start_ts_ms, end_ts_ms, n_readings, a AS from_latitude, "
    "b AS from_longitude, c AS to_latitude, e AS to_longitude, COALESCE(m, 0.0) AS distance_m, max_height FROM ("
    "SELECT vehicle_id, trip, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms, count(*) AS n_readings, "
    "max(height) AS max_height FROM t WHERE loaded = 1 GROUP BY vehicle_id, trip) g "
    "LEFT JOIN d ON d.vehicle_id = g.vehicle_id AND d.trip = g.trip"
)
_WATCHED = ["speed", "height", "latitude", "longitude", "hour", "minute", "weekday", "angle", "height_diff",
            "speed_rolling", "height_rolling"]
# Every week beside all rows up to it: the largest difference of two running shares.
FEATURE_DRIFT_SQL = (
    "WITH r AS (SELECT CAST(date_trunc('week', make_timestamp(ts_ms * 1000)) AS DATE) AS week, * "
    f"FROM ({BUILD_FEATURES_SQL}) f WHERE ts_ms > 0), "
    "v AS (" + " UNION ALL ".join(f"SELECT week, '{c}' AS feature, round(CAST({c} AS DOUBLE), 6) AS value FROM r"
                                  for c in _WATCHED) + "), "
    "p AS (SELECT w.week AS week_start, feature, value, v.week = w.week AS now FROM v "
    "JOIN (SELECT DISTINCT week FROM r) w ON v.week <= w.week WHERE w.week > (SELECT min(week) FROM r)), "
    "s AS (SELECT *, count(value) FILTER (WHERE now) OVER a AS nc, count(value) FILTER (WHERE NOT now) OVER a AS nb, "
    "count(value) FILTER (WHERE now) OVER b AS c, count(value) FILTER (WHERE NOT now) OVER b AS e FROM p "
    "WINDOW a AS (PARTITION BY week_start, feature), b AS (PARTITION BY week_start, feature ORDER BY value "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT week_start, feature, max(nc) AS n_current, max(nb) AS n_baseline, "
    "max(CASE WHEN nc > 0 AND nb > 0 AND value IS NOT NULL THEN abs(c / nc - e / nb) END) AS drift FROM s GROUP BY ALL "
    "HAVING bool_or(now)"
)


def _metres(a: str, b: str) -> str:
    return (f"(2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2) "
            f"+ cos(radians({a}.latitude)) * cos(radians({b}.latitude)) "
            f"* pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2)))))")


VEHICLE_ENCOUNTERS_SQL = (
    f"WITH r AS (SELECT * FROM duty_readings WHERE vehicle_id IS NOT NULL AND ts_ms > 0 AND {_FIX}), "
    f"p AS (SELECT CAST(make_timestamp(least(a.ts_ms, b.ts_ms) * 1000) AS DATE) AS day, a.vehicle_id AS vehicle_a, "
    f"b.vehicle_id AS vehicle_b, {_metres('a', 'b')} AS m, a.reading_id AS ra, b.reading_id AS rb FROM r a JOIN r b "
    "ON b.ts_ms BETWEEN a.ts_ms - 5000 AND a.ts_ms + 5000 WHERE a.vehicle_id < b.vehicle_id AND (a.speed > 0 OR b.speed > 0)) "
    "SELECT day, vehicle_a, vehicle_b, m AS closest_m, ra AS reading_a, rb AS reading_b FROM p WHERE m <= 20 "
    "QUALIFY row_number() OVER (PARTITION BY day, vehicle_a, vehicle_b ORDER BY m, ra, rb) = 1"
)
# Each dense position takes the smallest number that it can reach; the few steps of a chain are followed in full.
_PLACED = (
    f"t AS (SELECT * FROM ({LOAD_TRIPS_SQL}) l), "
    "e AS (SELECT from_latitude AS latitude, from_longitude AS longitude, 1 AS pickup FROM t WHERE from_latitude IS NOT NULL "
    "UNION ALL SELECT to_latitude, to_longitude, 0 FROM t WHERE to_latitude IS NOT NULL), "
    "k AS (SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS i FROM "
    "(SELECT latitude, longitude, count(*) AS n FROM e GROUP BY ALL) g), "
    f"near AS (SELECT a.i, b.i AS j, b.n FROM k a JOIN k b ON abs(a.latitude - b.latitude) < 0.0001 WHERE {_metres('a', 'b')} <= 5), "
    "dense AS (SELECT i FROM near GROUP BY i HAVING sum(n) >= 5), "
    "links AS (SELECT i, j FROM near WHERE i IN (FROM dense) AND j IN (FROM dense)), "
    "reach AS (SELECT i, j FROM links UNION SELECT r.i, l.j FROM reach r JOIN links l ON l.i = r.j), "
    "d AS (SELECT i, dense_rank() OVER (ORDER BY min(j)) AS place FROM reach GROUP BY i), "
    "m AS (SELECT latitude, longitude, coalesce(d.place, (SELECT min(d.place) FROM near JOIN d ON d.i = near.j WHERE near.i = k.i)) "
    "AS place FROM k LEFT JOIN d ON d.i = k.i)"
)
LOADING_PLACES_SQL = (
    f"WITH RECURSIVE {_PLACED} SELECT place, CAST(sum(pickup) AS BIGINT) AS n_pickups, "
    "CAST(sum(1 - pickup) AS BIGINT) AS n_setdowns, avg(e.latitude) AS latitude, avg(e.longitude) AS longitude "
    "FROM e JOIN m ON m.latitude = e.latitude AND m.longitude = e.longitude WHERE place IS NOT NULL GROUP BY place"
)
MATERIAL_FLOW_SQL = (
    f"WITH RECURSIVE {_PLACED} SELECT coalesce(a.place, 0) AS from_place, coalesce(b.place, 0) AS to_place, count(*) AS n_trips, "
    "count(DISTINCT vehicle_id) AS n_vehicles, avg(distance_m) AS mean_distance_m, avg(end_ts_ms - start_ts_ms) / 1000 AS mean_duration_s "
    "FROM t LEFT JOIN m a ON a.latitude = from_latitude AND a.longitude = from_longitude "
    "LEFT JOIN m b ON b.latitude = to_latitude AND b.longitude = to_longitude GROUP BY ALL"
)
