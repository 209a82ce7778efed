"""How far the values of a period have moved from all values before it.

The measure is the largest difference between two shares: of the period's values, and of all earlier
ones, that are at most x. It lies at one of the period's own values or just below one. So each distinct
value of a period needs the number of earlier values up to it, for all periods at once. Comparing every
value with every period would multiply the data by the number of periods. Instead the periods are halved
again and again: at each level, the values of a right half look up the values of the left half beside it,
and the levels of a period together cover all periods before it. The data grow only with the logarithm
of the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.sequence import GPOS, group_scans, sequence
from fleetspark.session import checkpoint, join_small


def distribution_drift(values: DataFrame) -> DataFrame:
    """One row per ``feature`` and ``period``, except the first period: ``n_current``, ``n_baseline`` and
    ``drift`` from 0 (equal shares everywhere) to 1 (no overlap).

    ``values`` has ``period`` (any orderable type), ``feature`` and a double ``value``. Null and NaN values
    don't count; ``drift`` is null where a period or all before it have no other values. Repeated rows
    count each time.
    """
    known = F.col("value").isNotNull() & ~F.isnan("value")
    counts = checkpoint(values.groupBy("period", "feature", F.when(known, F.col("value")).alias("value"))
                        .agg(F.count("*").alias("n")))
    numbers = counts.select("period").distinct().select(
        "period", (F.row_number().over(Window.orderBy("period")) - 1).alias("number")).persist()
    n_levels = max(numbers.count() - 1, 0).bit_length()
    own = checkpoint(join_small(counts.where(F.col("value").isNotNull()), numbers, "period").drop("period"))

    totals = join_small(counts, numbers, "period").groupBy("feature", "period", "number").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_current"))
    earlier = Window.partitionBy("feature").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("n_baseline", F.coalesce(F.sum("n_current").over(earlier), F.lit(0)))

    ranked = sequence(own, ["feature", "number"], [F.col("value").asc()])
    ranked = group_scans(ranked, ranked.df, [(F.col("n"), "upto", "sum", False)]).select("feature", "number", "value", "n", "upto")
    rows = ranked.join(_earlier_values(own, n_levels), ["feature", "number", "value"])
    rows = join_small(rows, totals.drop("period"), ["feature", "number"])
    at = F.abs(F.col("upto") / F.col("n_current") - F.col("earlier_upto") / F.col("n_baseline"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("n_current") - F.col("earlier_below") / F.col("n_baseline"))
    drift = rows.where("n_baseline > 0").groupBy("feature", "number").agg(F.max(F.greatest(at, below)).alias("drift"))
    return (totals.where("number > 0").join(drift, ["feature", "number"], "left")
            .select("period", "feature", "n_current", "n_baseline", "drift"))


def _earlier_values(own: DataFrame, n_levels: int) -> DataFrame:
    """For each value of a period, how many values of all earlier periods are at most it, and below it."""
    levels = own.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max(n_levels - 1, 0)))))
    half = F.expr("shiftright(number, level)")
    levels = levels.withColumn("pair", F.floor(half / 2)).withColumn("right", half % 2 == 1)
    group = ["feature", "level", "pair"]
    left = levels.where(~F.col("right")).groupBy(*group, "value").agg(F.sum("n").alias("n"))
    both = left.withColumn("number", F.lit(-1)).unionByName(levels.where("right").select(*group, "value", "n", "number"))
    # Of equal values, the left half's one row comes first.
    seq = sequence(both, group, [F.col("value").asc(), F.col("number").asc()])
    is_left = F.col("number") < 0
    found = group_scans(seq, seq.df, [
        (F.when(is_left, F.col("n")).otherwise(0), "upto", "sum", False),
        (F.when(is_left, F.struct(F.col(GPOS).alias("at"), F.col("value").alias("value"), F.col("n").alias("n"))), "near", "max", False)])
    equal = F.when(F.col("near.value") == F.col("value"), F.col("near.n")).otherwise(0)
    return found.where(~is_left).groupBy("feature", "number", "value").agg(
        F.sum("upto").alias("earlier_upto"), F.sum(F.col("upto") - equal).alias("earlier_below"))
