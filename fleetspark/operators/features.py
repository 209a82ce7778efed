"""Motion, rolling and calendar features of time-ordered readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.telemetry import (clip_height, clip_speed, compass_direction,
                                            movement_angle, time_parts)
from fleetspark.operators.sequence import Sequence, neighbours

MOTION_INPUTS = ["latitude", "longitude", "height", "speed"]


def _delta(c: str, prev: Column) -> Column:
    """Change since the previous row; 0 on the first row or when either value is null."""
    return F.coalesce(F.col(c) - prev, F.lit(0.0))


def trailing_mean(values: list[Column]) -> Column:
    """Mean of the non-null values; null if all are null."""
    s = None
    n = None
    for v in values:
        term = F.coalesce(v, F.lit(0.0))
        cnt = F.when(v.isNotNull(), 1).otherwise(0)
        s = term if s is None else s + term
        n = cnt if n is None else n + cnt
    return F.when(n > 0, s / n)


def motion_features(seq: Sequence, df: DataFrame | None = None,
                    rolling_across_groups: bool = False) -> DataFrame:
    """Adds dlat, dlon, direction, angle, height_diff, speed_rolling and height_rolling.

    Deltas and ``height_diff`` restart at each vehicle. The trailing three-row means stay within
    the vehicle unless ``rolling_across_groups``, in which case they span the previous vehicle's
    last rows as one continuous sequence.
    """
    g = list(seq.group)
    n = neighbours(seq, MOTION_INPUTS + g, before=2, after=0,
                   within_group=not rolling_across_groups, df=df)
    same1 = F.col("_has_prev1")
    same2 = F.col("_has_prev2")
    for c in g:
        same1 = same1 & F.col(f"prev1_{c}").eqNullSafe(F.col(c))
        same2 = same2 & F.col(f"prev2_{c}").eqNullSafe(F.col(c))

    def prev(k, c, same):
        return F.when(same, F.col(f"prev{k}_{c}"))

    dlat = F.when(same1, _delta("latitude", F.col("prev1_latitude"))).otherwise(F.lit(0.0))
    dlon = F.when(same1, _delta("longitude", F.col("prev1_longitude"))).otherwise(F.lit(0.0))
    hdiff = F.when(same1, _delta("height", F.col("prev1_height")))
    if rolling_across_groups:
        r1, r2 = F.col("_has_prev1"), F.col("_has_prev2")
    else:
        r1, r2 = same1, same2
    out = (n.withColumn("dlat", dlat).withColumn("dlon", dlon)
            .withColumn("direction", compass_direction(F.col("dlat"), F.col("dlon")))
            .withColumn("angle", movement_angle(F.col("dlat"), F.col("dlon")))
            .withColumn("height_diff", hdiff)
            .withColumn("speed_rolling", trailing_mean([prev(2, "speed", r2), prev(1, "speed", r1),
                                                        F.col("speed")]))
            .withColumn("height_rolling", trailing_mean([prev(2, "height", r2),
                                                         prev(1, "height", r1), F.col("height")])))
    drop = [c for c in out.columns if c.startswith("prev") or c.startswith("_has_")]
    return out.drop(*drop)


def clip_outliers(df: DataFrame) -> DataFrame:
    """Caps height at 6.7 m and speed at 20 m/s; no lower cap; nulls stay null."""
    return (df.withColumn("height", clip_height(F.col("height")))
              .withColumn("speed", clip_speed(F.col("speed"))))


def time_features(df: DataFrame, ms_col: str = "ts_ms", with_ts: bool = False) -> DataFrame:
    parts = time_parts(F.col(ms_col))
    out = df
    for name in (["ts"] if with_ts else []) + ["hour", "minute", "second", "weekday"]:
        out = out.withColumn(name, parts[name])
    return out


EARTH_RADIUS_M = 6371008.8


def valid_fix(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere, by default of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def daily_summary(seq: Sequence) -> DataFrame:
    """Per vehicle and UTC day: readings, percent on duty, percent loaded (of known labels) and
    metres moved since the previous reading of the same vehicle (both fixes valid; a step is
    counted on the day of its later reading). Readings without a time have no day."""
    n = neighbours(seq, ["latitude", "longitude"], before=1, after=0)
    step = F.when(valid_fix(F.col("latitude"), F.col("longitude"))
                  & valid_fix(F.col("prev1_latitude"), F.col("prev1_longitude")),
                  haversine_m(F.col("prev1_latitude"), F.col("prev1_longitude"),
                              F.col("latitude"), F.col("longitude")))
    parts = time_parts(F.col("ts_ms"))
    day = F.to_date(parts["ts"])
    return (n.withColumn("day", day).withColumn("_step", step)
            .filter(F.col("day").isNotNull())
            .groupBy("vehicle_id", "day")
            .agg(F.count("*").alias("n_readings"),
                 (F.lit(100.0) * F.count_if(F.col("onduty") == 1) / F.count("*")).alias("onduty_pct"),
                 F.try_divide(F.lit(100.0) * F.count_if(F.col("loaded") == 1),
                              F.count("loaded")).alias("loaded_pct"),
                 F.coalesce(F.sum("_step"), F.lit(0.0)).alias("moved_m"))
            .select("vehicle_id", "day", F.col("n_readings").cast("long"), "onduty_pct",
                    "loaded_pct", "moved_m"))
