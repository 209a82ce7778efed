"""Every job with a reference SQL statement, run on the smallest data set and compared."""

import importlib

import pytest

from tests.helpers import assert_same

MODULES = ["logs", "features", "ingest", "model"]


def _pairs():
    out = []
    for m in MODULES:
        jobs = importlib.import_module(f"fleetspark.jobs.{m}")
        sql = importlib.import_module(f"fleetspark.jobs.{m}_sql")
        for name in dir(sql):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                job = getattr(jobs, fn, None)
                if job is not None and getattr(job, "__module__", "") == jobs.__name__:
                    out.append((m, fn, getattr(jobs, fn), getattr(sql, name)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("module,name,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, data_root, module, name, job, sql):
    data_dir = f"{data_root}/sf0.001"
    assert_same(job(spark, data_dir), data_dir, sql)


SEQUENCE_JOBS = ["on_duty_periods", "duty_period_spans", "consolidate_fleet", "label_run_ids",
                 "build_features", "build_features_global", "roc_auc", "assign_row_ids", "load_trips",
                 "feature_drift", "fleet_demand", "loading_places"]


@pytest.mark.parametrize("name", SEQUENCE_JOBS)
def test_small_buckets_give_the_same_result(spark, data_root, small_buckets, name):
    pair = [p for p in PAIRS if p[1] == name][0]
    data_dir = f"{data_root}/sf0.001"
    assert_same(pair[2](spark, data_dir), data_dir, pair[3])
