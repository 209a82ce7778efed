"""Places where vehicles load and unload, found from the positions alone by their density.

A position is dense if enough others are near it; dense positions near each other form a place. Space is
cut into cubes so small that all positions in one are near each other. So a cube with enough positions
needs no comparison at all, and all other cubes hold only a few positions each. Only those few are
compared with what is around them, however many loads one place has.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.components import connected_components
from fleetspark.operators.features import haversine_m
from fleetspark.operators.proximity import EARTH_RADIUS_M, cube_of, cubes_within, space_point
from fleetspark.operators.sequence import POS, sequence
from fleetspark.session import checkpoint, join_small

# One of each pair of opposite directions, in which a cube's outermost positions are taken.
DIRECTIONS = [d for d in product((-1, 0, 1), repeat=3) if d > (0, 0, 0)]


def _near(a: Column, b: Column, reach_m: float) -> Column:
    return haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"], EARTH_RADIUS_M) <= reach_m


def find_places(positions: DataFrame, reach_m: float = 5.0, min_positions: int = 5) -> DataFrame:
    """The ``place`` of each distinct ``latitude`` and ``longitude``, null for those in no place.

    ``positions`` has valid positions and ``n``, how often each occurs. A position is dense if at least
    ``min_positions``, itself included, lie within ``reach_m``. Chains of dense positions form a place; any
    other position belongs to the first place with a dense position within reach. Places are numbered from
    1 by their southernmost dense position, then from west to east.
    """
    side = reach_m / math.sqrt(3) * 0.999
    known = positions.groupBy("latitude", "longitude").agg(F.sum("n").alias("n"))
    known = known.withColumn("point", space_point(F.col("latitude"), F.col("longitude")))
    known = checkpoint(known.select("*", cube_of(F.col("point"), side).alias("cube"), F.monotonically_increasing_id().alias("id")))
    # All positions of a cube share a node: its smallest id.
    cubes = checkpoint(known.groupBy("cube").agg(F.min("id").alias("node"), (F.sum("n") >= min_positions).alias("full")))
    known = checkpoint(join_small(known, cubes, "cube"))

    at = F.struct("latitude", "longitude")
    few = known.where(~F.col("full")).select("id", "node", at.alias("a"), F.explode(cubes_within(F.col("point"), reach_m, side)).alias("cube"))
    others = known.select("cube", F.col("id").alias("near_id"), F.col("node").alias("near_node"), "full", "n", at.alias("b"))
    near = checkpoint(few.join(others, "cube").where(_near(F.col("a"), F.col("b"), reach_m))
                      .select("id", "node", "near_id", "near_node", "full", "n"))
    dense = checkpoint(near.groupBy("id", "node").agg(F.sum("n").alias("n")).where(F.col("n") >= min_positions).select("id", "node"))

    # From here on a link leads from a dense position, or from any, to a dense one.
    to_dense = near.join(dense.select(F.col("id").alias("near_id"), F.lit(True).alias("is_dense")), "near_id", "left").where(
        F.col("full") | F.col("is_dense"))
    links = to_dense.join(dense.select("id"), "id", "left_semi").select(F.col("node").alias("a"), F.col("near_node").alias("b"))
    groups = checkpoint(connected_components(links.union(_links_of_full_cubes(known, reach_m, side))))

    members = known.where("full").select("id", "node", "latitude", "longitude").union(
        known.join(dense.select("id"), "id", "left_semi").select("id", "node", "latitude", "longitude"))
    members = checkpoint(members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    south = members.groupBy("component").agg(F.min(at).alias("south"))
    numbered = sequence(south, [], [F.col("south").asc()]).df.select("component", (F.col(POS) + 1).alias("place"))
    inside = checkpoint(join_small(members, numbered, "component").select("id", "place"))
    beside = (to_dense.join(dense.select("id"), "id", "left_anti")
              .join(inside.select(F.col("id").alias("near_id"), "place"), "near_id").groupBy("id").agg(F.min("place").alias("place")))
    return known.join(inside.union(beside), "id", "left").select("latitude", "longitude", "place")


def _links_of_full_cubes(known: DataFrame, reach_m: float, side: float) -> DataFrame:
    """Links between full cubes that have positions near each other.

    The outermost positions of two cubes mostly show it. Only where they don't, and no other cubes
    connect the two, all positions are compared that lie within reach of the other cube.
    """
    point, at = F.col("point"), F.struct("latitude", "longitude")
    along = [sum(point[a] * sign for a, sign in zip("xyz", d) if sign) for d in DIRECTIONS]
    outer = F.array(*[pick(at, way) for way in along for pick in (F.min_by, F.max_by)])
    full = checkpoint(known.where("full").groupBy("cube", "node").agg(F.array_distinct(outer).alias("outer")))
    centre = F.struct(*[((F.col("cube")[a] + 0.5) * side).alias(a) for a in "xyz"])
    # Positions within reach are at most two cubes apart.
    around = full.select(F.col("node").alias("a"), F.col("outer").alias("outer_a"), F.col("cube").alias("cube_a"),
                         F.explode(cubes_within(centre, 2 * side, side)).alias("cube"))
    pairs = around.join(full.select("cube", F.col("node").alias("b"), F.col("outer").alias("outer_b")), "cube").where("a < b")
    shown = F.exists("outer_a", lambda p: F.exists("outer_b", lambda q: _near(p, q, reach_m)))
    pairs = checkpoint(pairs.select("a", "b", "cube_a", F.col("cube").alias("cube_b"), shown.alias("shown")))
    links = pairs.where("shown").select("a", "b")

    groups = checkpoint(connected_components(links))
    for end in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    unclear = checkpoint(pairs.where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))).select("a", "b", "cube_a", "cube_b"))

    def within_reach_of(cube):
        away = [F.greatest(cube[a] * side - point[a], point[a] - (cube[a] + 1) * side, F.lit(0.0)) for a in "xyz"]
        return sum(d * d for d in away) <= reach_m * reach_m * 1.001

    rows = known.where("full").select("node", "point", at.alias("at"))
    left = rows.join(unclear, F.col("node") == F.col("a")).where(within_reach_of(F.col("cube_b"))).select("a", "b", F.col("at").alias("p"))
    right = rows.join(unclear, F.col("node") == F.col("b")).where(within_reach_of(F.col("cube_a"))).select("a", "b", F.col("at").alias("q"))
    found = left.join(right, ["a", "b"]).where(_near(F.col("p"), F.col("q"), reach_m)).select("a", "b").distinct()
    return links.union(found)


def _ends(trips: DataFrame) -> DataFrame:
    ends = F.array(*[F.struct(F.col(f"{end}_latitude").alias("latitude"), F.col(f"{end}_longitude").alias("longitude"),
                              F.lit(end == "from").cast("int").alias("pickup")) for end in ("from", "to")])
    return (trips.select(F.explode(ends).alias("e")).select("e.*").where("latitude IS NOT NULL").groupBy("latitude", "longitude")
            .agg(F.sum("pickup").alias("n_pickups"), F.count("*").alias("n")))


def loading_places(trips: DataFrame) -> DataFrame:
    """One row per place where the vehicles of ``trips`` regularly load or unload: how often they did, and
    the mean position."""
    ends = checkpoint(_ends(trips))
    rows = ends.join(find_places(ends).where("place IS NOT NULL"), ["latitude", "longitude"])
    n = F.sum("n")
    return rows.groupBy("place").agg(
        F.sum("n_pickups").alias("n_pickups"), (n - F.sum("n_pickups")).alias("n_setdowns"),
        (F.sum(F.col("latitude") * F.col("n")) / n).alias("latitude"), (F.sum(F.col("longitude") * F.col("n")) / n).alias("longitude"))


def material_flow(trips: DataFrame) -> DataFrame:
    """Loads carried from each place to each other one, with the mean way and time; place 0 stands for
    anywhere else and for trips without a position."""
    trips = checkpoint(trips)
    places = checkpoint(find_places(_ends(trips)).where("place IS NOT NULL"))
    for end in ("from", "to"):
        named = places.select(F.col("latitude").alias(f"{end}_latitude"), F.col("longitude").alias(f"{end}_longitude"),
                              F.col("place").alias(f"{end}_place"))
        trips = join_small(trips, named, [f"{end}_latitude", f"{end}_longitude"], "left")
    return trips.groupBy(*[F.coalesce(f"{end}_place", F.lit(0)).alias(f"{end}_place") for end in ("from", "to")]).agg(
        F.count("*").alias("n_trips"), F.countDistinct("vehicle_id").alias("n_vehicles"), F.avg("distance_m").alias("mean_distance_m"),
        (F.avg(F.col("end_ts_ms") - F.col("start_ts_ms")) / 1000).alias("mean_duration_s"))
