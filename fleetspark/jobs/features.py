"""Jobs over consolidated readings: label cleaning, motion, rolling and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.parsing import epoch_ms_to_ntz
from fleetspark.functions.telemetry import format_epoch_ms
from fleetspark.operators import drift
from fleetspark.operators import features as feat
from fleetspark.operators import labels, places, proximity, trips
from fleetspark.operators.sequence import sequence
from fleetspark.plans import features as plan
from fleetspark.plans.training import feature_table
from fleetspark.schema import CATEGORICAL_FEATURES, INTERVAL_FEATURES, NUMERIC_FEATURES
from fleetspark.session import use_utc
from fleetspark.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "duty_readings")


def _vehicle_seq(spark, data_dir):
    """What the label queries read of each vehicle's readings, in order."""
    rows = plan.forklift_readings(_readings(spark, data_dir))
    return labels.vehicle_sequence(rows.select("reading_id", "vehicle_id", "loaded", "ts_ms"))


def fill_label_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.fill_label_gaps(_vehicle_seq(spark, data_dir)).select(
        "reading_id", "vehicle_id", "loaded", "filled")


def fill_label_gaps_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.fill_label_gaps_global(_readings(spark, data_dir)).select(
        "reading_id", "loaded", "filled")


def drop_label_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.drop_label_spikes(_vehicle_seq(spark, data_dir)).select(
        "reading_id", "vehicle_id", "loaded", "dropped")


def label_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_runs(_vehicle_seq(spark, data_dir)).select(
        "reading_id", "vehicle_id", "loaded", "run_id", "run_len")


def label_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_run_summary(labels.label_runs(_vehicle_seq(spark, data_dir)))


def filter_short_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.filter_short_runs(_vehicle_seq(spark, data_dir)).select(
        "reading_id", "vehicle_id", "loaded")


def sort_by_vehicle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _readings(spark, data_dir).filter(F.col("category") == "forklifts")
    seq = sequence(rows.select("reading_id", "vehicle_id", "ts_ms"), [],
                   [F.col("vehicle_id").asc_nulls_last(), F.col("ts_ms").asc_nulls_last(),
                    F.col("reading_id").asc()])
    return seq.df.select("reading_id", (F.col("_pos") + 1).alias("pos"))


def _motion(spark, data_dir):
    return plan.per_vehicle_motion(_readings(spark, data_dir))


def coordinate_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("reading_id", "dlat", "dlon")


def compass_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("reading_id", "direction")


def movement_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("reading_id", "angle")


def height_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("reading_id", "height_diff")


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _motion(spark, data_dir).select("reading_id", "speed_rolling", "height_rolling")


def rolling_means_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.rolling_means_global(_readings(spark, data_dir))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.clip_outliers(_readings(spark, data_dir)).select("reading_id", "height", "speed")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.time_features(_readings(spark, data_dir), with_ts=True).select(
        "reading_id", "ts", "hour", "minute", "second", "weekday")


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).select("reading_id",
                                             format_epoch_ms(F.col("ts_ms")).alias("ts_text"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, saved for training."""
    return feature_table(_readings(spark, data_dir))


def build_features_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.build_features_global(_readings(spark, data_dir))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    f = plan.build_features(_readings(spark, data_dir))
    return f.select("reading_id", F.col("loaded").alias("label"), *CATEGORICAL_FEATURES,
                    *INTERVAL_FEATURES, *NUMERIC_FEATURES)


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and UTC day, over all categories: readings, share on duty, share loaded and
    metres moved, for fleet utilisation reports."""
    rows = _readings(spark, data_dir).filter(F.col("vehicle_id").isNotNull()).select(
        "reading_id", "vehicle_id", "loaded", "onduty", "ts_ms", "latitude", "longitude")
    return feat.daily_summary(labels.vehicle_sequence(rows))


# Features whose distribution is watched; categories are not.
DRIFT_FEATURES = [*NUMERIC_FEATURES, *INTERVAL_FEATURES]


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load a forklift carried: when, from where to where, how far and how high."""
    return trips.load_trips(plan.build_features(_readings(spark, data_dir)))


def loading_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where forklifts regularly pick up and set down loads."""
    return places.loading_places(load_trips(spark, data_dir))


def material_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads carried between the loading places, with way and time, to plan the site's layout."""
    return places.material_flow(load_trips(spark, data_dir))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that came dangerously close to each other, per day, to separate lanes."""
    return proximity.encounters(_readings(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, how far each model feature has moved from all weeks before, to tell when the load
    classifier needs training again."""
    rows = plan.build_features(_readings(spark, data_dir)).where(F.col("ts_ms") > 0)
    time = epoch_ms_to_ntz(F.col("ts_ms"))
    named = [F.struct(F.lit(c).alias("feature"), (F.round(F.col(c).cast("double"), 6) + 0.0).alias("value"))
             for c in DRIFT_FEATURES]
    values = (rows.select(F.date_sub(F.to_date(time), F.weekday(time)).alias("period"), F.explode(F.array(*named)).alias("v"))
              .select("period", "v.feature", "v.value"))
    return drift.distribution_drift(values).withColumnRenamed("period", "week_start").select(
        "week_start", "feature", "n_current", "n_baseline", "drift")
