"""Loads that a vehicle carried, from its cleaned and time-ordered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.features import haversine_m, valid_fix
from fleetspark.operators.labels import vehicle_sequence
from fleetspark.operators.sequence import GPOS, group_scans, neighbours

TRIP_EARTH_RADIUS_M = 6_371_000.0


def load_trips(readings: DataFrame) -> DataFrame:
    """One row per maximal stretch of a vehicle's readings with ``loaded = 1``.

    Readings without a positive time are left out first. ``trip`` counts a vehicle's trips from 1. The
    ``from_`` and ``to_`` columns hold the first and last valid position, and ``distance_m`` adds up the
    way from each valid position to the next, also over readings without one.
    """
    seq = vehicle_sequence(readings.where(F.col("ts_ms") > 0))
    rows = neighbours(seq, ["loaded", "latitude", "longitude"], before=1, after=0)
    loaded, was_loaded = F.col("loaded") == 1, F.coalesce(F.col("prev1_loaded") == 1, F.lit(False))
    begins = loaded & ~was_loaded
    fix_before = F.when(was_loaded & valid_fix(F.col("prev1_latitude"), F.col("prev1_longitude")), F.struct(
        (F.col(GPOS) - 1).alias("at"), F.col("prev1_latitude").alias("latitude"), F.col("prev1_longitude").alias("longitude")))
    # The latest position is the largest by place, so a running maximum carries it along.
    rows = group_scans(seq, rows, [(F.when(begins, 1).otherwise(0), "trip", "sum", False),
                                   (F.when(begins, F.col(GPOS)), "begin", "max", False),
                                   (fix_before, "fix", "max", False)]).where(loaded)
    valid = valid_fix(F.col("latitude"), F.col("longitude"))
    step = F.when(valid & (F.col("fix.at") >= F.col("begin")), haversine_m(
        F.col("fix.latitude"), F.col("fix.longitude"), F.col("latitude"), F.col("longitude"), TRIP_EARTH_RADIUS_M))
    fix = F.when(valid, F.struct(GPOS, "latitude", "longitude"))
    trips = rows.groupBy("vehicle_id", "trip").agg(
        F.min("ts_ms").alias("start_ts_ms"), F.max("ts_ms").alias("end_ts_ms"), F.count("*").alias("n_readings"),
        F.min(fix).alias("first"), F.max(fix).alias("last"), F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_m"),
        F.max("height").alias("max_height"))
    return trips.select(
        "vehicle_id", F.col("trip").cast("long").alias("trip"), "start_ts_ms", "end_ts_ms", "n_readings",
        F.col("first.latitude").alias("from_latitude"), F.col("first.longitude").alias("from_longitude"),
        F.col("last.latitude").alias("to_latitude"), F.col("last.longitude").alias("to_longitude"), "distance_m", "max_height")
