"""Plan checks: no Python UDF anywhere, and no window that gathers all rows in one task."""

import pytest

from fleetspark.jobs import features, ingest, logs, model
from fleetspark.plans.features import READING_COLUMNS, build_features

JOBS = [logs.on_duty_periods, logs.category_summary, features.build_features,
        features.label_run_ids, ingest.cast_typed_rows, model.roc_auc]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_partitioned_windows(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_feature_build_shuffles_and_sorts_once(spark, small_buckets):
    rows = [(i, f"v{i % 3}", i % 7 / 2, int(i % 11 > 4), i // 2 * 60_000, 50 + i % 5 / 100, 7.0, i % 4 / 3, "forklifts")
            for i in range(300)]
    readings = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        [*READING_COLUMNS, "category"], "long string double int long double double double string".split())))
    in_buckets = build_features(readings).collect()
    spark.conf.unset("fleetspark.sequence.bucketRows")
    whole = build_features(readings)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
    found = whole.collect()
    assert len(found) > 100 and sorted(found) == sorted(in_buckets)
