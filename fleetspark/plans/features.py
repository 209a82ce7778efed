"""Feature build for the load classifier over consolidated forklift readings.

Steps, in order: repair single-row label dropouts; drop readings in label runs shorter than
three rows (one pass); over the kept rows, derive coordinate deltas, heading, angle, height change
and trailing means from unclipped values; cap height and speed; add calendar parts in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import features as feat
from fleetspark.operators import labels
from fleetspark.operators.sequence import neighbours, reindex, sequence

FEATURE_COLUMNS = ["reading_id", "vehicle_id", "loaded", "height", "speed", "latitude",
                   "longitude", "ts_ms", "direction", "angle", "height_diff", "speed_rolling",
                   "height_rolling", "hour", "minute", "second", "weekday"]

READING_COLUMNS = ["reading_id", "vehicle_id", "height", "loaded", "ts_ms", "latitude",
                   "longitude", "speed"]


def forklift_readings(readings: DataFrame, category: str = "forklifts",
                      keep_null_vehicle: bool = False) -> DataFrame:
    rows = readings.filter(F.col("category") == F.lit(category))
    if not keep_null_vehicle:
        rows = rows.filter(F.col("vehicle_id").isNotNull())
    return rows.select(*READING_COLUMNS)


def _finish(motion: DataFrame) -> DataFrame:
    return feat.time_features(feat.clip_outliers(motion)).select(
        *[F.col(c) for c in FEATURE_COLUMNS[:-4]],
        F.col("hour"), F.col("minute"), F.col("second"), F.col("weekday"))


def build_features(readings: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Per-vehicle feature build (labels and rolling means never cross vehicles)."""
    seq = labels.vehicle_sequence(forklift_readings(readings), bucket_rows, read_once=True)
    kept = labels.fill_then_filter(seq).select(*READING_COLUMNS, "_pos", "_gpos", "_bkt")
    kept_seq = reindex(seq, kept)
    return _finish(feat.motion_features(kept_seq))


def fill_label_gaps_global(readings: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Gap filling over all forklift rows in ``reading_id`` order, whatever their vehicle."""
    rows = forklift_readings(readings, keep_null_vehicle=True)
    seq = sequence(rows, [], [F.col("reading_id").asc()], bucket_rows)
    return labels.fill_label_gaps(seq, within_group=False)


def build_features_global(readings: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Feature build with cross-vehicle gap filling (file order) and trailing means that run on
    across vehicle boundaries; deltas, heading and height change still restart per vehicle."""
    filled = (fill_label_gaps_global(readings, bucket_rows)
              .filter(F.col("vehicle_id").isNotNull()).select(*READING_COLUMNS))
    seq = labels.vehicle_sequence(filled, bucket_rows, across_groups=True)
    kept = labels.filter_short_runs(seq).select(*READING_COLUMNS, "_pos", "_gpos", "_bkt")
    kept_seq = reindex(seq, kept)
    return _finish(feat.motion_features(kept_seq, rolling_across_groups=True))


def rolling_means_global(readings: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    seq = labels.vehicle_sequence(forklift_readings(readings), bucket_rows, across_groups=True)
    return feat.motion_features(seq, rolling_across_groups=True).select(
        "reading_id", "speed_rolling", "height_rolling")


def per_vehicle_motion(readings: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Motion features of every forklift reading (no label cleaning)."""
    seq = labels.vehicle_sequence(forklift_readings(readings), bucket_rows, read_once=True)
    return feat.motion_features(seq)


def unlabelled_features(readings: DataFrame) -> DataFrame:
    """Features of the forklift readings without a label. No reading is dropped for its label, so each
    has its true neighbours."""
    return _finish(per_vehicle_motion(readings)).where(F.col("loaded").isNull())


__all__ = ["unlabelled_features", "build_features", "build_features_global", "fill_label_gaps_global",
           "rolling_means_global", "per_vehicle_motion", "neighbours", "FEATURE_COLUMNS"]
