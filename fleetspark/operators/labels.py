"""Load-label cleaning over each vehicle's time-ordered readings.

A vehicle's readings are ordered by ``ts_ms`` ascending with nulls last, then ``reading_id``.
Label judgements always use the original values of the neighbours, never values already
rewritten in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.sequence import GPOS, Sequence, group_scans, neighbours, sequence

MIN_RUN = 3


def vehicle_sequence(readings: DataFrame, bucket_rows: int | None = None,
                     across_groups: bool = False, read_once: bool = False) -> Sequence:
    """Readings of each ``vehicle_id`` (exact text) by ``ts_ms`` nulls last, then reading_id."""
    return sequence(readings, ["vehicle_id"],
                    [F.col("ts_ms").asc_nulls_last(), F.col("reading_id").asc()], bucket_rows,
                    across_groups, read_once)


def _bridge(before: Column, here: Column, after: Column, outer: int, inner: int) -> Column:
    """``outer`` where ``inner`` sits between two ``outer`` values; nulls never match."""
    return F.when((here == inner) & (before == outer) & (after == outer), F.lit(outer)) \
        .otherwise(here)


def fill_label_gaps(seq: Sequence, label: str = "loaded", within_group: bool = True) -> DataFrame:
    """A 0 between two 1s becomes 1 (``filled`` marks changed rows)."""
    n = neighbours(seq, [label], before=1, after=1, within_group=within_group)
    new = _bridge(F.col(f"prev1_{label}"), F.col(label), F.col(f"next1_{label}"), 1, 0)
    return (n.withColumn("filled", F.coalesce(new != F.col(label), F.lit(False)))
             .withColumn(label, new))


def drop_label_spikes(seq: Sequence, label: str = "loaded") -> DataFrame:
    """A 1 between two 0s becomes 0 (``dropped`` marks changed rows)."""
    n = neighbours(seq, [label], before=1, after=1)
    new = _bridge(F.col(f"prev1_{label}"), F.col(label), F.col(f"next1_{label}"), 0, 1)
    return (n.withColumn("dropped", F.coalesce(new != F.col(label), F.lit(False)))
             .withColumn(label, new))


def label_runs(seq: Sequence, label: str = "loaded") -> DataFrame:
    """Adds ``run_id`` (from 1 per vehicle) and ``run_len``. A run is a maximal stretch of equal
    labels; a null label equals nothing, so it is a run of one."""
    n = neighbours(seq, [label], before=1, after=1)
    same_prev = F.coalesce(F.col(f"prev1_{label}") == F.col(label), F.lit(False))
    same_next = F.coalesce(F.col(f"next1_{label}") == F.col(label), F.lit(False))
    n = (n.withColumn("_new", F.when(same_prev, 0).otherwise(1))
          .withColumn("_sp", F.when(~same_prev, F.col(GPOS)))
          .withColumn("_ep", F.when(~same_next, F.col(GPOS))))
    n = group_scans(seq, n, [(F.col("_new"), "run_id", "sum", False),
                             (F.col("_sp"), "_start", "max", False),
                             (F.col("_ep"), "_end", "min", True)])
    return (n.withColumn("run_id", F.col("run_id").cast("long"))
             .withColumn("run_len", (F.col("_end") - F.col("_start") + 1).cast("long"))
             .drop("_new", "_sp", "_ep", "_start", "_end"))


def label_run_summary(runs: DataFrame, label: str = "loaded") -> DataFrame:
    """One row per (vehicle, run): label, length, first and last reading (map-side combined)."""
    pos = F.struct(F.col(GPOS), F.col("reading_id"))
    return (runs.groupBy("vehicle_id", "run_id")
            .agg(F.min(label).alias(label), F.count("*").alias("n_rows"),
                 F.min(pos).alias("_f"), F.max(pos).alias("_l"))
            .select("vehicle_id", "run_id", F.col(label).cast("int").alias(label),
                    F.col("n_rows").cast("long"), F.col("_f.reading_id").alias("first_reading_id"),
                    F.col("_l.reading_id").alias("last_reading_id")))


def in_long_run(labels: dict[int, Column], min_run: int = MIN_RUN) -> Column:
    """True where the row (offset 0) lies in a run of at least ``min_run`` equal labels, given the
    labels at offsets -(min_run-1)..(min_run-1) (null where outside the vehicle)."""
    here = labels[0]
    eq = {k: F.coalesce(labels[k] == here, F.lit(False)) for k in labels if k != 0}
    cond = F.lit(False)
    for start in range(-(min_run - 1), 1):
        window = [k for k in range(start, start + min_run) if k != 0]
        c = F.lit(True)
        for k in window:
            c = c & eq[k]
        cond = cond | c
    return here.isNotNull() & cond


def filter_short_runs(seq: Sequence, label: str = "loaded", min_run: int = MIN_RUN) -> DataFrame:
    """Keeps rows whose run has at least ``min_run`` rows, in one pass (runs that become adjacent
    are not merged). Run length only needs the ``min_run - 1`` neighbours on each side."""
    r = min_run - 1
    n = neighbours(seq, [label], before=r, after=r)
    labels = {0: F.col(label)}
    for k in range(1, r + 1):
        labels[-k] = F.col(f"prev{k}_{label}")
        labels[k] = F.col(f"next{k}_{label}")
    return n.filter(in_long_run(labels, min_run))


def fill_then_filter(seq: Sequence, label: str = "loaded", min_run: int = MIN_RUN) -> DataFrame:
    """Gap filling followed by the short-run filter, from one neighbour pass: the filled label at
    offsets -r..r needs the original labels at offsets -(r+1)..(r+1)."""
    r = min_run - 1
    n = neighbours(seq, [label], before=r + 1, after=r + 1)

    def orig(k):
        if k == 0:
            return F.col(label)
        return F.col(f"prev{-k}_{label}") if k < 0 else F.col(f"next{k}_{label}")

    filled = {k: _bridge(orig(k - 1), orig(k), orig(k + 1), 1, 0) for k in range(-r, r + 1)}
    n = n.withColumn("filled", F.coalesce(filled[0] != F.col(label), F.lit(False)))
    keep = in_long_run(filled, min_run)
    return n.withColumn(label, filled[0]).filter(keep)
