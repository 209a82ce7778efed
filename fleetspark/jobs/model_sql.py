"""Reference SQL (DuckDB dialect) for the model jobs that SQL can state: evaluation of the
stored model runs, the class weight and the fitted preprocessing statistics."""

from fleetspark.jobs.features_sql import BUILD_FEATURES_SQL, FILL_LABEL_GAPS_SQL

_SCORED = (
    "SELECT s.run_name, CAST(d.loaded AS INTEGER) AS label, "
    "CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS prediction, s.score "
    "FROM load_scores s JOIN duty_readings d ON d.reading_id = s.reading_id "
    "WHERE d.loaded IN (0, 1)"
)
_CELLS = (
    f"SELECT run_name, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, "
    f"count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, "
    f"count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
    f"count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM ({_SCORED}) s "
    f"GROUP BY run_name"
)
CONFUSION_MATRIX_SQL = (
    f"SELECT run_name, 0 AS label, 0 AS prediction, CAST(tn AS BIGINT) AS count FROM ({_CELLS}) c "
    f"UNION ALL SELECT run_name, 0, 1, CAST(fp AS BIGINT) FROM ({_CELLS}) c "
    f"UNION ALL SELECT run_name, 1, 0, CAST(fn AS BIGINT) FROM ({_CELLS}) c "
    f"UNION ALL SELECT run_name, 1, 1, CAST(tp AS BIGINT) FROM ({_CELLS}) c"
)


def _r(num, den):
    return f"CASE WHEN ({den}) > 0 THEN ({num}) * 1.0 / ({den}) ELSE 0.0 END"


_PRF = (
    f"SELECT run_name, {_r('tp', 'tp + fp')} AS p1, {_r('tp', 'tp + fn')} AS r1, "
    f"{_r('tn', 'tn + fn')} AS p0, {_r('tn', 'tn + fp')} AS r0, tp + fn AS s1, tn + fp AS s0, "
    f"tp + tn AS hits FROM ({_CELLS}) c"
)
_F = (f"SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1, "
      f"CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0, s0 + s1 AS tot "
      f"FROM ({_PRF}) p")
POSITIVE_CLASS_METRICS_SQL = f"SELECT run_name, f1, p1 AS precision_1, r1 AS recall_1, f1 AS f1_1 FROM ({_F}) f"
CLASSIFICATION_REPORT_SQL = (
    f"SELECT run_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, "
    f"CAST(s0 AS BIGINT) AS support FROM ({_F}) f "
    f"UNION ALL SELECT run_name, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM ({_F}) f "
    f"UNION ALL SELECT run_name, 'accuracy', NULL, NULL, {_r('hits', 'tot')}, CAST(tot AS BIGINT) "
    f"FROM ({_F}) f "
    f"UNION ALL SELECT run_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, "
    f"CAST(tot AS BIGINT) FROM ({_F}) f "
    f"UNION ALL SELECT run_name, 'weighted avg', {_r('p0 * s0 + p1 * s1', 'tot')}, "
    f"{_r('r0 * s0 + r1 * s1', 'tot')}, {_r('f0 * s0 + f1 * s1', 'tot')}, CAST(tot AS BIGINT) "
    f"FROM ({_F}) f"
)
_AUC_S = (
    f"SELECT run_name, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN "
    f"sum(p * (neg_below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc_score FROM ("
    f"SELECT *, COALESCE(sum(n) OVER (PARTITION BY run_name ORDER BY score "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM ("
    f"SELECT run_name, score, count(*) FILTER (WHERE label = 1) AS p, "
    f"count(*) FILTER (WHERE label = 0) AS n FROM ({_SCORED}) s GROUP BY run_name, score) g) h "
    f"GROUP BY run_name"
)
_AUC_P = (
    f"SELECT run_name, CASE WHEN (tp + fn) > 0 AND (tn + fp) > 0 THEN "
    f"(tp * tn + 0.5 * (tp * fp + fn * tn)) * 1.0 / ((tp + fn) * (tn + fp)) END AS auc_prediction "
    f"FROM ({_CELLS}) c"
)
ROC_AUC_SQL = (f"SELECT a.run_name, a.auc_score, b.auc_prediction FROM ({_AUC_S}) a "
               f"JOIN ({_AUC_P}) b ON a.run_name = b.run_name")
CLASS_WEIGHT_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE loaded = 0) AS BIGINT) AS negatives, "
    f"CAST(count(*) FILTER (WHERE loaded = 1) AS BIGINT) AS positives, "
    f"count(*) FILTER (WHERE loaded = 0) * 1.0 / count(*) FILTER (WHERE loaded = 1) AS weight "
    f"FROM ({BUILD_FEATURES_SQL}) f"
)
STAGE_ROW_COUNTS_SQL = (
    f"SELECT (SELECT CAST(count(*) AS BIGINT) FROM duty_readings WHERE category = 'forklifts') "
    f"AS rows_loaded, (SELECT CAST(count(*) AS BIGINT) FROM duty_readings WHERE "
    f"category = 'forklifts' AND vehicle_id IS NULL) AS rows_null_vehicle, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({FILL_LABEL_GAPS_SQL}) g WHERE filled) "
    f"AS labels_repaired, n AS rows_left, CAST(n - ceil(0.2 * n) AS BIGINT) AS train_rows, "
    f"CAST(ceil(0.2 * n) AS BIGINT) AS test_rows FROM (SELECT CAST(count(*) AS BIGINT) AS n "
    f"FROM ({BUILD_FEATURES_SQL}) f) c"
)
_MODE_ONE = (
    "SELECT '{c}' AS feature, (SELECT {c} FROM ({src}) f WHERE {c} IS NOT NULL GROUP BY {c} "
    "ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_value, (SELECT CAST(count(*) AS BIGINT) "
    "FROM ({src}) f WHERE {c} IS NULL) AS n_null"
)
IMPUTE_MODE_SQL = " UNION ALL ".join(_MODE_ONE.format(c=c, src=BUILD_FEATURES_SQL)
                                     for c in ["vehicle_id", "direction"])
_CONT = ["latitude", "longitude", "hour", "minute", "speed", "height", "weekday", "angle",
         "height_diff", "speed_rolling", "height_rolling"]
IMPUTE_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS n_null FROM ({BUILD_FEATURES_SQL}) f" for c in _CONT)
_IMPUTED = ("SELECT " + ", ".join(f"COALESCE(CAST({c} AS DOUBLE), avg(CAST({c} AS DOUBLE)) OVER ()) "
                                  f"AS {c}" for c in _CONT) + f" FROM ({BUILD_FEATURES_SQL}) f")
ROBUST_SCALE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, q[1] AS q1, q[2] AS median, q[3] AS q3, "
    f"CASE WHEN q[3] - q[1] = 0 THEN 1.0 ELSE q[3] - q[1] END AS scale FROM ("
    f"SELECT quantile_cont({c}, [0.25, 0.5, 0.75]) AS q FROM ({_IMPUTED}) i) t"
    for c in ["latitude", "longitude", "hour", "minute"])
STANDARD_SCALE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, stddev_pop({c}) AS std, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}) END AS scale FROM ({_IMPUTED}) i"
    for c in ["speed", "height", "weekday", "angle", "height_diff", "speed_rolling",
              "height_rolling"])
ONE_HOT_ENCODE_SQL = (
    "SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 "
    "AS INTEGER) AS slot, CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS width FROM ("
    + " UNION ".join(
        f"SELECT DISTINCT '{c}' AS feature, COALESCE({c}, (SELECT {c} FROM ({BUILD_FEATURES_SQL}) f2 "
        f"WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS value "
        f"FROM ({BUILD_FEATURES_SQL}) f" for c in ["vehicle_id", "direction"]) + ") v"
)

CHOOSE_THRESHOLD_SQL = (
    f"SELECT run_name, score AS threshold, 2.0 * tp / (tp + fp + pos) AS f1, "
    f"tp / (tp + fp) AS precision_1, CASE WHEN pos > 0 THEN tp / pos ELSE 0 END AS recall_1 FROM ("
    f"SELECT run_name, score, CAST(sum(p) OVER above AS DOUBLE) AS tp, "
    f"CAST(sum(n) OVER above AS DOUBLE) AS fp, sum(p) OVER (PARTITION BY run_name) AS pos FROM ("
    f"SELECT run_name, score, sum(label) AS p, sum(1 - label) AS n FROM ({_SCORED}) s "
    f"GROUP BY run_name, score) c WINDOW above AS (PARTITION BY run_name ORDER BY score DESC)) t "
    f"QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold DESC) = 1"
)
