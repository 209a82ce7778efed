"""Skew-safe ordered sequences: positions, neighbour rows and running aggregates.

Telemetry is processed as ordered sequences (a log file, a vehicle's readings). The obvious Spark
form, ``Window.partitionBy(vehicle).orderBy(time)``, sorts each whole group inside one task, and one
vehicle or file may hold a large share of all rows. Here instead:

1. ``sequence`` sorts globally by ``(group, order)``. Spark's range partitioner samples the
   composite key, which is unique thanks to a tie-break column, so even a single huge group is
   spread over many partitions. Each row is numbered densely from per-partition counts (the
   DataFrame form of ``zipWithIndex``): ``_pos`` over the whole sequence, ``_gpos`` within its group.
2. Positions are cut into buckets of at most ``bucket_rows`` consecutive rows (``_bkt``). Windows
   are partitioned by bucket, so every window task holds a bounded number of rows.
3. ``neighbours`` copies the few edge rows a bucket needs from the buckets beside it (a halo), so
   ``lag``/``lead`` up to a few rows are exact across bucket boundaries.
4. ``group_scan`` computes running sums, maxima or minima within a group as an in-bucket window plus
   a carry from the earlier buckets, taken from a small per-bucket summary table.

Only per-partition and per-bucket summaries (bounded by the partition and bucket counts plus the
number of groups) are aggregated separately; no group is ever collected into one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetspark.session import BROADCAST_MAX_ROWS, checkpoint, join_small

POS = "_pos"
GPOS = "_gpos"
BKT = "_bkt"

# Upper bound of rows per window bucket; each bucket is sorted inside one task.
MAX_BUCKET_ROWS = 1 << 21
MIN_BUCKET_ROWS = 64


@dataclass(frozen=True)
class Sequence:
    """A DataFrame whose rows carry ``_pos``, ``_gpos`` and ``_bkt`` for one sequence order."""

    df: DataFrame
    group: tuple[str, ...]
    bucket_rows: int
    whole_groups: bool = False   # every group is its own bucket (all groups are small)
    order: tuple[Column, ...] = ()   # set where rows are not materialised: their order in the group

    def with_df(self, df: DataFrame) -> "Sequence":
        return replace(self, df=df)

    def window(self) -> WindowSpec:
        """The rows of a bucket in order. Rows that are not materialised keep the keys they were numbered
        by, so that Spark neither shuffles nor sorts them again."""
        if self.order:
            return Window.partitionBy(*self.group).orderBy(*self.order)
        return Window.partitionBy(*self.bucket_keys()).orderBy(POS)

    def bucket_keys(self) -> list[str]:
        return [BKT, *self.group] if self.whole_groups else [BKT]


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str],
                  rows: int | None = None) -> DataFrame:
    """Attach a small summary keyed by ``keys`` (null-safe), broadcasting it behind a size check
    (``rows`` is its row count when already known)."""
    renamed = summary.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                             *[c for c in summary.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys])
    if rows is None:
        joined = join_small(df, renamed, on=cond, how="left")
    else:
        side = F.broadcast(renamed) if rows <= BROADCAST_MAX_ROWS else renamed
        joined = df.join(side, on=cond, how="left")
    return joined.drop(*[f"__k_{k}" for k in keys])


# Session setting that fixes the bucket size (small values exercise the bucket edges in tests).
BUCKET_ROWS_CONF = "fleetspark.sequence.bucketRows"


def _bucket_rows(spark, n: int, bucket_rows: int | None) -> int:
    bucket_rows = bucket_rows or spark.conf.get(BUCKET_ROWS_CONF, None)
    if bucket_rows:
        return max(int(bucket_rows), 4)
    target = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKET_ROWS, min(MAX_BUCKET_ROWS, math.ceil(max(n, 1) / max(target, 1))))


def sequence(df: DataFrame, group: list[str] | tuple[str, ...], order: list[Column],
             bucket_rows: int | None = None, across_groups: bool = False, read_once: bool = False) -> Sequence:
    """Number rows by ``(group asc nulls last, *order)``; ``order`` must make the key unique.

    When a size check finds every group small enough for one task, each group is numbered by a
    plain window and is its own bucket, and ``_pos`` counts within it. ``across_groups`` asks for the numbering over all groups
    (needed when neighbours are taken across group boundaries).

    With ``read_once`` small groups are not materialised: numbering and all later windows then share
    one shuffle and sort. It is for callers that read the sequence once, keep the columns of ``order``
    as they are, and whose input is cheap to read twice."""
    group = tuple(group)
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    # The input is read twice (a size check or the range partitioner's sample, then the sort):
    # keep it instead of computing it twice.
    forced = bucket_rows or df.sparkSession.conf.get(BUCKET_ROWS_CONF, None)
    if not read_once:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if group and not forced and not across_groups:
        largest = (df.groupBy(*group).count().agg(F.max("count")).first()[0]) or 0
        if largest <= MAX_BUCKET_ROWS:
            # Every group fits one task: a plain window per group, each group one bucket.
            w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
            out = (df.withColumn(GPOS, (F.row_number().over(w) - 1).cast("long"))
                     .withColumn(POS, F.col(GPOS))
                     .withColumn(BKT, F.xxhash64(*[F.col(g) for g in group])))
            if read_once:
                return Sequence(out, group, MAX_BUCKET_ROWS + 1, whole_groups=True, order=tuple(order))
            out = checkpoint(out)
            df.unpersist()
            return Sequence(out, group, MAX_BUCKET_ROWS + 1, whole_groups=True)
    if read_once:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (df.orderBy(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_ix", F.monotonically_increasing_id()
                           - F.col("_pid").cast("long") * F.lit(1 << 33)))
    ordered = checkpoint(ordered)
    df.unpersist()

    per_part = ordered.groupBy("_pid", *group).agg(F.count("*").alias("_n"),
                                                    F.min("_ix").alias("_ix0"))
    w_group = (Window.partitionBy(*[F.col(g) for g in group]).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1)) if group else None
    pid_tot = per_part.groupBy("_pid").agg(F.sum("_n").alias("_pn"))
    w_all = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pid_off = pid_tot.select("_pid", F.coalesce(F.sum("_pn").over(w_all), F.lit(0)).alias("_poff"))
    summary = per_part
    if group:
        summary = summary.withColumn("_goff", F.coalesce(F.sum("_n").over(w_group), F.lit(0)))
    else:
        summary = summary.join(pid_off.withColumnRenamed("_poff", "_goff"), "_pid")
    summary = summary.join(pid_off, "_pid").persist()
    rows, total = summary.agg(F.count("*"), F.sum("_n")).first()
    b = _bucket_rows(df.sparkSession, total or 0, bucket_rows)

    out = _join_summary(ordered, summary.drop("_n"), ["_pid", *group], rows)
    out = (out.withColumn(POS, (F.col("_poff") + F.col("_ix")).cast("long"))
              .withColumn(GPOS, (F.col("_goff") + F.col("_ix") - F.col("_ix0")).cast("long"))
              .withColumn(BKT, F.floor(F.col(POS) / F.lit(b)).cast("long"))
              .drop("_pid", "_ix", "_ix0", "_goff", "_poff"))
    return Sequence(out, group, b)


def reindex(seq: Sequence, df: DataFrame) -> Sequence:
    """Dense positions again after ``df`` (rows of ``seq``) lost some rows; the order is kept."""
    g = list(seq.group)
    b = seq.bucket_rows
    if seq.whole_groups:
        w = seq.window()
        out = (df.withColumn(GPOS, (F.row_number().over(w) - 1).cast("long"))
                 .withColumn(POS, F.col(GPOS)))
        return seq.with_df(out if seq.order else checkpoint(out))
    df = checkpoint(df)
    w_in = Window.partitionBy(BKT).orderBy(POS)
    w_in_g = Window.partitionBy(BKT, *g).orderBy(POS)
    local = (df.withColumn("_r", F.row_number().over(w_in) - 1)
               .withColumn("_rg", F.row_number().over(w_in_g) - 1))
    per_bkt_g = df.groupBy(BKT, *g).agg(F.count("*").alias("_n"))
    w_b = Window.orderBy(BKT).rowsBetween(Window.unboundedPreceding, -1)
    bkt_tot = per_bkt_g.groupBy(BKT).agg(F.sum("_n").alias("_bn"))
    bkt_off = bkt_tot.select(BKT, F.coalesce(F.sum("_bn").over(w_b), F.lit(0)).alias("_boff"))
    if g:
        w_g = (Window.partitionBy(*[F.col(c) for c in g]).orderBy(BKT)
               .rowsBetween(Window.unboundedPreceding, -1))
        summary = per_bkt_g.withColumn("_goff", F.coalesce(F.sum("_n").over(w_g), F.lit(0)))
        summary = summary.join(bkt_off, BKT).drop("_n")
    else:
        summary = bkt_off.withColumn("_goff", F.col("_boff"))
    out = _join_summary(local, summary, [BKT, *g])
    out = (out.withColumn(POS, (F.col("_boff") + F.col("_r")).cast("long"))
              .withColumn(GPOS, (F.col("_goff") + F.col("_rg")).cast("long"))
              .withColumn(BKT, F.floor(F.col(POS) / F.lit(b)).cast("long"))
              .drop("_r", "_rg", "_boff", "_goff"))
    return seq.with_df(checkpoint(out))


def neighbours(seq: Sequence, cols: list[str], before: int = 1, after: int = 1,
               within_group: bool = True, df: DataFrame | None = None) -> DataFrame:
    """Add ``prev{k}_{c}`` (k = 1..before) and ``next{k}_{c}`` (k = 1..after) for each column.

    A neighbour outside the sequence, or in another group when ``within_group``, is null, and
    ``_has_prev{k}`` / ``_has_next{k}`` tell whether it exists.
    """
    base = seq.df if df is None else df
    b = seq.bucket_rows
    if before > b or after > b:
        raise ValueError("bucket_rows must be at least the neighbour distance")
    # Each row goes to its own bucket and, near a bucket edge, also to the bucket beside it
    # (one pass over the data; the copies are the halo and are dropped after the window).
    if seq.whole_groups:
        u = base.withColumn("_home", F.lit(True))
    else:
        off = F.col(POS) % F.lit(b)
        targets = F.array(F.col(BKT))
        if before:
            targets = F.when(off >= b - before,
                             F.array(F.col(BKT), F.col(BKT) + 1)).otherwise(targets)
        if after:
            targets = F.when(off < after,
                             F.concat(targets, F.array(F.col(BKT) - 1))).otherwise(targets)
        u = (base.select("*", F.posexplode(targets).alias("_copy", "_tb"))
             .withColumn(BKT, F.col("_tb")).withColumn("_home", F.col("_copy") == 0)
             .drop("_copy", "_tb"))
    w = seq.window()
    if seq.whole_groups and not within_group:
        raise ValueError("neighbours across groups need a sequence numbered over all groups")
    grp = list(seq.group) if within_group and not seq.whole_groups else []
    exprs = []

    def same(fn, k):
        # The halo holds the rows next to each bucket edge, so a neighbour exists exactly when
        # the shifted position is present (and, within groups, the group is the same).
        cond = fn(F.col(POS), k).isNotNull()
        for gcol in grp:
            cond = cond & fn(F.col(gcol), k).eqNullSafe(F.col(gcol))
        return cond

    for name, shift, reach in (("prev", F.lag, before), ("next", F.lead, after)):
        for k in range(1, reach + 1):
            has = same(lambda c, kk: shift(c, kk).over(w), k)
            exprs.append(has.alias(f"_has_{name}{k}"))
            for c in cols:
                value = shift(c, k).over(w)  # null where there is no such row
                exprs.append((F.when(has, value) if grp else value).alias(f"{name}{k}_{c}"))
    return u.select("*", *exprs).filter(F.col("_home")).drop("_home")


def group_scan(seq: Sequence, df: DataFrame, value: Column, out: str, how: str = "sum",
               reverse: bool = False) -> DataFrame:
    """Running ``sum``/``max``/``min`` of ``value`` within each group along the sequence order,
    inclusive of the current row; ``reverse`` runs from the group's end backwards."""
    return group_scans(seq, df, [(value, out, how, reverse)])


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def group_scans(seq: Sequence, df: DataFrame, specs) -> DataFrame:
    """Several running aggregates in one pass; ``specs`` holds (value, out, how, reverse)."""
    g = list(seq.group)
    tmp = df
    for i, (value, _, _, _) in enumerate(specs):
        tmp = tmp.withColumn(f"_v{i}", value)
    tmp = checkpoint(tmp)
    local = tmp
    per_bkt_aggs = []
    for i, (_, _, how, reverse) in enumerate(specs):
        order = F.col(POS).desc() if reverse else F.col(POS).asc()
        w_in = (Window.partitionBy(BKT, *g).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0))
        local = local.withColumn(f"_l{i}", _AGG[how](f"_v{i}").over(w_in))
        per_bkt_aggs.append(_AGG[how](f"_v{i}").alias(f"_b{i}"))
    if seq.whole_groups:
        for i, (_, out, how, _) in enumerate(specs):
            # A sum over nulls alone is 0, as it is across buckets.
            found = F.col(f"_l{i}")
            local = local.withColumn(out, F.coalesce(found, F.lit(0)) if how == "sum" else found)
        return local.drop(*[f"_{k}{i}" for i in range(len(specs)) for k in "vl"])
    per_bkt = tmp.groupBy(BKT, *g).agg(*per_bkt_aggs)
    carries = []
    for i, (_, _, how, reverse) in enumerate(specs):
        border = F.col(BKT).desc() if reverse else F.col(BKT).asc()
        w_c = (Window.partitionBy(*[F.col(c) for c in g]).orderBy(border) if g
               else Window.orderBy(border)).rowsBetween(Window.unboundedPreceding, -1)
        carries.append(_AGG[how](f"_b{i}").over(w_c).alias(f"_c{i}"))
    carry = per_bkt.select(BKT, *g, *carries)
    joined = _join_summary(local, carry, [BKT, *g])
    for i, (_, out, how, _) in enumerate(specs):
        c, loc = F.col(f"_c{i}"), F.col(f"_l{i}")
        if how == "sum":
            res = F.coalesce(c, F.lit(0)) + F.coalesce(loc, F.lit(0))
        elif how == "max":
            res = F.greatest(c, loc)
        else:
            res = F.least(c, loc)
        joined = joined.withColumn(out, res)
    drop = [f"_{k}{i}" for i in range(len(specs)) for k in "vlc"]
    return joined.drop(*drop)


def dense_positions(df: DataFrame, group: list[str], order: list[Column],
                    bucket_rows: int | None = None) -> DataFrame:
    """``df`` with ``_pos`` (0-based over all rows) and ``_gpos`` (0-based within the group)."""
    return sequence(df, group, order, bucket_rows, across_groups=True).df
