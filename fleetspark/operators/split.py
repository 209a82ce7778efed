"""Reproducible stratified train/test split.

The test set has exactly ceil(fraction * n) rows, shared between the labels by largest
remainder. Within each label, rows are ranked by a seeded hash of their key (ties by the key),
so the split depends only on the rows and the seed, never on partitioning or input order.
Rows need no sorting for this: counts of hash ranges show in which range a label's last test row
lies, and only that range is ranked, so all other rows stay where they are. The ranking uses the
distributed sequence numbering, since a range holds very many rows if they share a key. A row-level split puts neighbouring readings on both sides, so holdout scores
are optimistic for time series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.sequence import GPOS, sequence


# Rows are counted by so many leading bits of their hash.
RANGE_BITS = 12


def holdout_quota(counts: dict[int, int], fraction: float = 0.2) -> dict[int, int]:
    """Test rows per label: floor or ceiling of the proportional share, summing to
    ceil(fraction * n)."""
    n = sum(counts.values())
    total = math.ceil(round(fraction * n, 9))
    shares = {k: total * v / n for k, v in counts.items()} if n else {}
    quota = {k: math.floor(s) for k, s in shares.items()}
    left = total - sum(quota.values())
    for k in sorted(shares, key=lambda k: (-(shares[k] - quota[k]), k))[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "label", key: str = "reading_id",
                     fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: 'test' or 'train'."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = holdout_quota(counts, fraction)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    hash_range = F.shiftright("_h", 64 - RANGE_BITS)
    sizes = hashed.groupBy(F.col(label).alias("label"), hash_range.alias("at")).count().collect()
    earlier, last, cut = F.lit(False), F.lit(False), F.lit(None).cast("long")
    for value, wanted in quota.items():
        ranges = sorted((r["at"], r["count"]) for r in sizes if r["label"] == value)
        before = 0
        for at, n in ranges:
            if before + n >= wanted:
                break
            before += n
        here = F.coalesce(F.col(label) == F.lit(value), F.lit(False))  # rows without a label are for training
        earlier = earlier | (here & (hash_range < at))
        last = last | (here & (hash_range == at))
        cut = F.when(here, F.lit(wanted - before)).otherwise(cut)
    ranked = sequence(hashed.where(last), [label], [F.col("_h").asc(), F.col(key).asc()]).df
    ranked = ranked.withColumn("_test", F.col(GPOS) < cut).drop("_pos", "_gpos", "_bkt")
    return (hashed.where(~last).withColumn("_test", earlier).unionByName(ranked)
            .withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_h", "_test"))
