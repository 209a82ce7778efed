"""Places, encounters and duty overlaps against plain versions, on positions and times made up for the test."""

import datetime
import math
import random

import pytest

from fleetspark.operators.duty import fleet_demand
from fleetspark.operators.places import find_places
from fleetspark.operators.proximity import encounters

METRE = math.degrees(1 / 6_371_000)


def _metres(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, v)) for v in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def _scatter(rnd, centre, n, spread):
    """``n`` positions around ``centre``, on both sides of the 180th meridian if it lies there."""
    lat, lon = centre
    for _ in range(n):
        north, east = rnd.gauss(0, spread), rnd.gauss(0, spread)
        x = lon + east * METRE / max(math.cos(math.radians(lat)), 1e-9)
        yield max(-90.0, min(90.0, lat + north * METRE)), (x + 180) % 360 - 180


def _places(positions, reach=5, least=5):
    known = sorted(set(positions))
    near = {p: [q for q in known if _metres(p, q) <= reach] for p in known}
    dense = {p for p in known if sum(positions.count(q) for q in near[p]) >= least}
    place, number = {}, 0
    for start in sorted(dense):
        if start not in place:
            number, todo = number + 1, [start]
            while todo:
                p = todo.pop()
                if p not in place:
                    place[p] = number
                    todo += [q for q in near[p] if q in dense]
    return {p: place.get(p) or min((place[q] for q in near[p] if q in dense), default=None) for p in known}


@pytest.mark.parametrize("centre", [(50.0, 8.0), (0.0, 180.0), (89.99999, 0.0), (-33.0, -70.0)])
def test_places(spark, centre):
    rnd = random.Random(str(centre))
    lat, lon = centre
    positions = list(_scatter(rnd, centre, 150, 14)) + list(_scatter(rnd, centre, 60, 1)) + [centre] * 6
    # Two crowded spots whose edges are just within and just out of reach of each other, and far ones.
    for north, east in [(60, 0), (67, 0), (90, 0), (97.5, 1)]:
        positions += list(_scatter(rnd, (max(-90, lat - north * METRE), lon + east * METRE), 25, 0.5))
    rows = [(a, b, 1) for a, b in positions]
    found = find_places(spark.createDataFrame(rows, "latitude double, longitude double, n long")).collect()
    assert {(r["latitude"], r["longitude"]): r["place"] for r in found} == _places(positions)
    assert len(found) == len(set(positions))


def test_places_of_nothing(spark):
    assert find_places(spark.createDataFrame([], "latitude double, longitude double, n long")).count() == 0
    lone = spark.createDataFrame([(1.0, 1.0, 4), (2.0, 2.0, 5)], "latitude double, longitude double, n long")
    assert {r["latitude"]: r["place"] for r in find_places(lone).collect()} == {1.0: None, 2.0: 1}


@pytest.mark.parametrize("centre", [(50.0, 8.0), (0.0, 180.0), (89.999, 0.0)])
def test_encounters(spark, centre):
    rnd = random.Random(7)
    day = 86_400_000
    rows = [(i, rnd.choice(["a", "b", "B", "b ", None]), rnd.choice([day - 6000, 2 * day]) + rnd.randrange(0, 12_000), *at,
             rnd.choice([None, 0.0, 0.0, 1.5])) for i, at in enumerate(_scatter(rnd, centre, 150, 25))]
    rows += [(1000 + r[0], *r[1:]) for r in rows[::3]]
    rows += [(2000, "a", 0, *centre, 1.0), (2001, "b", None, *centre, 1.0), (2002, "b", day, None, 8.0, 1.0), (2003, "b", day, 95.0, 8.0, 1.0)]
    want = {}
    good = [r for r in rows if r[1] is not None and (r[2] or 0) > 0 and r[3] is not None and r[3] <= 90]
    for a in good:
        for b in good:
            metres = _metres(a[3:5], b[3:5])
            if a[1] < b[1] and abs(a[2] - b[2]) <= 5000 and metres <= 20 and ((a[5] or 0) > 0 or (b[5] or 0) > 0):
                key = datetime.date(1970, 1, 1) + datetime.timedelta(days=min(a[2], b[2]) // day), a[1], b[1]
                want[key] = min(want.get(key, (99,)), (round(metres, 6), a[0], b[0]))
    frame = spark.createDataFrame(rows, "reading_id long, vehicle_id string, ts_ms long, latitude double, longitude double, speed double")
    found = {tuple(r)[:3]: (round(r["closest_m"], 6), r["reading_a"], r["reading_b"]) for r in encounters(frame).collect()}
    assert len(want) > 5 and found == want


def test_vehicles_on_duty_at_once(spark, small_buckets):
    rnd = random.Random(3)
    periods = [(c, a, a + rnd.randrange(0, 30)) for c in "ab" for a in (rnd.randrange(0, 200) for _ in range(20))]
    # Two at once from the start, none alone before; and a period without a length.
    periods += [("c", 5, 9), ("c", 5, 9), ("c", 1, 1)]
    want = {}
    for c in "abc":
        at_once = [sum(a <= t < b for k, a, b in periods if k == c) for t in range(300)]
        for n in range(1, max(at_once) + 1):
            want[c, n] = sum(x >= n for x in at_once), next(t for t, x in enumerate(at_once) if x >= n)
    found = fleet_demand(spark.createDataFrame(periods, "category string, start_ts_ms long, end_ts_ms long")).collect()
    assert {(r["category"], r["n_vehicles"]): (r["duration_ms"], r["first_ts_ms"]) for r in found} == want
