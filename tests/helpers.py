import datetime
import decimal
import math

import duckdb

TABLES = ["log_files", "log_lines", "fleet_manifest", "duty_readings", "load_scores",
          "upload_files", "upload_lines", "stored_vehicle_data"]


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm_value(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return sorted((tuple(_norm_value(x) for x in r) for r in rows), key=repr)


def assert_same(df, data_dir, sql):
    cols, expected = run_sql(data_dir, sql)
    assert df.columns == cols
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected)
    if got != want:
        only_got = sorted(set(got) - set(want), key=repr)[:5]
        only_want = sorted(set(want) - set(got), key=repr)[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in job: {only_got}; "
                             f"only in reference: {only_want}")
