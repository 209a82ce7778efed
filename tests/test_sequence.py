"""The skew-safe sequence primitive against plain windows on small, odd inputs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetspark.operators.sequence import dense_positions, group_scans, neighbours, reindex, sequence


def _rows(n=200, groups=("a", "b", None, "hot"), seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(groups + ("hot",) * 6)  # one group holds most rows
        ts = rnd.choice([None, 0, 5, 5, rnd.randint(1, 50)])
        out.append((i, g, ts, rnd.choice([None, 0, 1, 1])))
    return out


def _df(spark):
    return spark.createDataFrame(_rows(), "id long, g string, ts long, v int")


def _plain(df):
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), "id")
    return df.select("id", F.lag("v", 1).over(w).alias("p1"), F.lag("v", 2).over(w).alias("p2"),
                     F.lead("v", 1).over(w).alias("n1"),
                     (F.row_number().over(w) - 1).alias("gpos"),
                     F.sum(F.coalesce("v", F.lit(0))).over(
                         w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs"))


def test_positions_neighbours_and_scans_match_plain_windows(spark):
    df = _df(spark)
    want = {r["id"]: r for r in _plain(df).collect()}
    for bucket in (4, 5, 7, 1000, None):
        seq = sequence(df, ["g"], [F.col("ts").asc_nulls_last(), F.col("id").asc()], bucket)
        assert seq.whole_groups == (bucket is None)
        n = neighbours(seq, ["v"], before=2, after=1)
        n = group_scans(seq, n, [(F.coalesce(F.col("v"), F.lit(0)), "cs", "sum", False)])
        got = {r["id"]: r for r in n.collect()}
        assert set(got) == set(want)
        for i, r in got.items():
            w = want[i]
            assert (r["prev1_v"], r["prev2_v"], r["next1_v"]) == (w["p1"], w["p2"], w["n1"]), i
            assert r["_gpos"] == w["gpos"]
            assert r["cs"] == w["cs"]


def test_global_positions_are_dense_and_ordered(spark):
    df = _df(spark)
    seq = sequence(df, [], [F.col("id").asc()], 6)
    rows = sorted(seq.df.select("id", "_pos").collect())
    assert [r["_pos"] for r in rows] == list(range(len(rows)))


def test_reindex_after_filter(spark):
    df = _df(spark)
    seq = sequence(df, ["g"], [F.col("ts").asc_nulls_last(), F.col("id").asc()], 5)
    kept = seq.df.filter(F.col("id") % 3 != 0)
    re = reindex(seq, kept)
    got = {r["id"]: r["_gpos"] for r in re.df.collect()}
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), "id")
    want = {r["id"]: r["k"] for r in df.filter(F.col("id") % 3 != 0)
            .select("id", (F.row_number().over(w) - 1).alias("k")).collect()}
    assert got == want


def test_reverse_min_scan(spark):
    df = _df(spark)
    seq = sequence(df, ["g"], [F.col("ts").asc_nulls_last(), F.col("id").asc()], 4)
    out = group_scans(seq, seq.df, [(F.col("v"), "mn", "min", True)])
    got = {r["id"]: r["mn"] for r in out.collect()}
    w = (Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), "id")
         .rowsBetween(0, Window.unboundedFollowing))
    want = {r["id"]: r["mn"] for r in df.select("id", F.min("v").over(w).alias("mn")).collect()}
    assert got == want


def test_all_group_sizes_give_the_same(spark):
    df, order = _df(spark), [F.col("ts").asc_nulls_last(), F.col("id").asc()]
    results = []
    for bucket in (5, None):
        seq = sequence(df, ["g"], order, bucket)
        sums = group_scans(seq, seq.df, [(F.when(F.col("v") == 1, 1), "s", "sum", False)])
        places = dense_positions(df, ["g"], order, bucket)
        results.append((sorted(sums.select("id", "s").collect()), sorted(places.select("id", "_pos", "_gpos").collect())))
    assert results[0] == results[1]
