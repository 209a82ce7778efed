"""Finding positions near each other without comparing all pairs.

Positions become points in space, in metres from the Earth's centre, and space is cut into cubes. The
straight line between two points is never longer than the way over the surface, so a position within
reach lies in one of a few cubes around. Unlike a grid of degrees, this needs no special case at the
180th meridian or at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.parsing import epoch_ms_to_ntz
from fleetspark.operators.features import haversine_m, valid_fix
from fleetspark.session import checkpoint

EARTH_RADIUS_M = 6_371_000.0
# Added to each reach against rounding, in metres.
MARGIN_M = 0.001
AXES = "xyz"


def space_point(latitude: Column, longitude: Column) -> Column:
    """The position as a struct ``x, y, z`` in metres."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct((F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"),
                    (F.sin(lat) * EARTH_RADIUS_M).alias("z"))


def cube_of(point: Column, side: float) -> Column:
    """The cube of edge length ``side`` that holds ``point``, by its whole numbers ``x, y, z``."""
    return F.struct(*[F.floor(point[a] / side).alias(a) for a in AXES])


def cubes_within(point: Column, reach: float, side: float) -> Column:
    """All cubes that can hold a position within ``reach`` metres of ``point``: those around it that the
    Earth's surface passes through."""
    def along(axis):
        return F.sequence(F.floor((point[axis] - reach - MARGIN_M) / side), F.floor((point[axis] + reach + MARGIN_M) / side))

    def on_surface(cube):
        centre = F.sqrt(sum((cube[a] + 0.5) * (cube[a] + 0.5) for a in AXES)) * side
        return F.abs(centre - EARTH_RADIUS_M) <= side * math.sqrt(3) / 2 + MARGIN_M

    cubes = F.flatten(F.transform(along("x"), lambda x: F.flatten(F.transform(along("y"), lambda y: F.transform(
        along("z"), lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
    return F.filter(cubes, on_surface)


def encounters(readings: DataFrame, reach_m: float = 20.0, window_ms: int = 5_000) -> DataFrame:
    """Pairs of vehicles that came within ``reach_m`` of each other, with at least one moving.

    One row per pair and UTC day of the earlier reading: ``closest_m`` and the two readings of that
    moment. Two readings meet if their times differ by at most ``window_ms``. Readings without a vehicle,
    a positive time or a valid position are left out; a null speed counts as standing.

    Readings are joined by time slot and cube. What one slot and cube hold is bounded by the vehicles
    that fit there and their reading rate, as repeated readings are merged first.
    """
    side = 4 * reach_m
    moving = F.coalesce(F.col("speed") > 0, F.lit(False)).alias("moving")
    rows = (readings.where(F.col("vehicle_id").isNotNull() & (F.col("ts_ms") > 0) & valid_fix(F.col("latitude"), F.col("longitude")))
            .groupBy("vehicle_id", "ts_ms", "latitude", "longitude", moving).agg(F.min("reading_id").alias("reading_id")))
    rows = checkpoint(rows.withColumn("point", space_point(F.col("latitude"), F.col("longitude"))))
    slot = F.floor(F.col("ts_ms") / window_ms)
    reading = F.struct("vehicle_id", "reading_id", "ts_ms", "latitude", "longitude", "moving")
    later = rows.select(slot.alias("slot"), cube_of(F.col("point"), side).alias("cube"), reading.alias("later"))
    # A later reading lies in the same time slot or the next one.
    earlier = (rows.select(reading.alias("earlier"), F.explode(F.array(slot, slot + 1)).alias("slot"), "point")
               .select("earlier", "slot", F.explode(cubes_within(F.col("point"), reach_m, side)).alias("cube")))
    pairs = earlier.join(later, ["slot", "cube"]).where(
        (F.col("earlier.vehicle_id") != F.col("later.vehicle_id")) & (F.col("earlier.moving") | F.col("later.moving"))
        & (F.col("later.ts_ms") - F.col("earlier.ts_ms")).between(0, window_ms))
    first = F.col("earlier.vehicle_id") < F.col("later.vehicle_id")
    a, b = F.when(first, F.col("earlier")).otherwise(F.col("later")), F.when(first, F.col("later")).otherwise(F.col("earlier"))
    pairs = pairs.select(F.to_date(epoch_ms_to_ntz(F.col("earlier.ts_ms"))).alias("day"), a.alias("a"), b.alias("b")).withColumn(
        "metres", haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"), EARTH_RADIUS_M))
    closest = F.min(F.struct("metres", F.col("a.reading_id").alias("a"), F.col("b.reading_id").alias("b"))).alias("closest")
    return (pairs.where(F.col("metres") <= reach_m)
            .groupBy("day", F.col("a.vehicle_id").alias("vehicle_a"), F.col("b.vehicle_id").alias("vehicle_b")).agg(closest)
            .select("day", "vehicle_a", "vehicle_b", F.col("closest.metres").alias("closest_m"), F.col("closest.a").alias("reading_a"),
                    F.col("closest.b").alias("reading_b")))
