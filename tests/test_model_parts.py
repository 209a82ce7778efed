"""Metrics, split and preprocessing statistics on hand-made inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import metrics, preprocessing as prep, split
from fleetspark.operators.split import stratified_split, holdout_quota


def _scored(spark, tn, fp, fn, tp, run="r"):
    rows = ([(run, 0, 0, 0.1)] * tn + [(run, 0, 1, 0.9)] * fp + [(run, 1, 0, 0.2)] * fn
            + [(run, 1, 1, 0.8)] * tp)
    return spark.createDataFrame(rows, "run_name string, label int, prediction int, score double")


def test_positive_class_and_auc_from_counts(spark):
    s = _scored(spark, 5, 1, 2, 2)
    m = metrics.positive_class_metrics(s).first()
    assert m["precision_1"] == pytest.approx(2 / 3)
    assert m["recall_1"] == pytest.approx(1 / 2)
    assert m["f1"] == pytest.approx(4 / 7) and m["f1_1"] == m["f1"]
    assert metrics.auc_from_counts(s).first()["auc"] == pytest.approx(2 / 3)
    cm = {(r["label"], r["prediction"]): r["count"] for r in metrics.confusion_matrix(s).collect()}
    assert cm == {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}


def test_auc_by_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("a", rnd.choice([0, 1]), 0, rnd.choice([0.1, 0.2, 0.5, 0.5, 0.7, 0.9]))
            for _ in range(60)] + [("b", 1, 0, 0.3)] * 3
    df = spark.createDataFrame(rows, "run_name string, label int, prediction int, score double")
    got = {r["run_name"]: r["auc"] for r in metrics.auc_by_rank(df, "score").collect()}
    pos = [s for r, lab, _, s in rows if r == "a" and lab == 1]
    neg = [s for r, lab, _, s in rows if r == "a" and lab == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0
               for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert got["a"] == pytest.approx(want)
    assert got["b"] is None


def test_report_rows(spark):
    rep = {r["row_label"]: r for r in metrics.classification_report(_scored(spark, 5, 1, 2, 2))
           .collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rep["accuracy"]["f1"] == pytest.approx(0.7) and rep["accuracy"]["precision"] is None
    assert rep["0"]["support"] == 6 and rep["1"]["support"] == 4


def test_quota_and_split(spark):
    assert holdout_quota({0: 9601, 1: 1984}) == {0: 1920, 1: 397}
    assert holdout_quota({0: 3, 1: 2}) == {0: 1, 1: 0}
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(103)]
    df = spark.createDataFrame(rows, "reading_id long, label int")
    a = {r["reading_id"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["reading_id"]: r["split"] for r in stratified_split(df.repartition(7).orderBy(
        F.rand(1))).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 21


def test_split_ranks_only_the_rows_near_the_quota(spark, monkeypatch):
    n_ranked, sequence = [], split.sequence
    monkeypatch.setattr(split, "sequence", lambda df, *order: n_ranked.append(df.count()) or sequence(df, *order))
    keys = [*range(3000), *[7] * 500, *[None] * 300]
    rows = [(key, None if i % 50 == 0 else int(i % 7 < 3)) for i, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "reading_id long, label int")
    hashes = {r[0]: r[1] for r in df.select("reading_id", F.xxhash64(F.lit(42), "reading_id")).distinct().collect()}
    quota = holdout_quota({v: sum(label == v for _, label in rows) for v in (0, 1, None)})
    want = [(key, label, "train") for key, label in rows if label is None]
    for value in (0, 1):
        ranked = sorted((key for key, label in rows if label == value), key=lambda k: (hashes[k], k or 0))
        want += [(key, value, "test" if i < quota[value] else "train") for i, key in enumerate(ranked)]
    assert sorted(map(tuple, stratified_split(df).collect()), key=repr) == sorted(want, key=repr)
    assert n_ranked[0] < 1000
    few = stratified_split(df.where("reading_id = 5 and label is not null")).collect()
    assert [r["split"] for r in few] == ["test"]


def test_scalers_and_imputers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert prep.fit_quantiles_exact(df, ["x"])["x"] == [1.75, 2.5, 4.75]
    ties = spark.createDataFrame([(v,) for v in [1.0] * 40 + [2.0] * 50 + [7.0] * 11 + [None]], "x double")
    assert prep.fit_quantiles_exact(ties, ["x"])["x"] == [1.0, 2.0, 2.0]
    assert prep.fit_quantiles_approx(ties, ["x"])["x"] == [1.0, 2.0, 2.0]
    assert prep.fit_pop_std(df, ["x"])["x"] == pytest.approx(3.535534, abs=1e-6)
    cat = spark.createDataFrame([("E",), ("",), ("",), ("E",), (None,), ("WN",)], "d string")
    assert prep.fit_modes(cat, ["d"]) == [("d", "", 1)]
