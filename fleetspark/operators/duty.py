"""Duty periods of vehicle logs.

Each log file is one sequence, ordered by ``ts_ms`` ascending with nulls last, then ``seq`` (the
line number) as tie-break. A vehicle is on duty where ``onduty = 1``. The cuts keep the on-duty
rows plus a few edge rows around each period, judged on neighbours in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.sequence import GPOS, POS, Sequence, group_scan, neighbours, sequence


def file_sequence(rows: DataFrame, bucket_rows: int | None = None) -> Sequence:
    """Rows of each ``source_file`` in file order: ``ts_ms`` nulls last, then ``seq``."""
    return sequence(rows, ["source_file"],
                    [F.col("ts_ms").asc_nulls_last(), F.col("seq").asc()], bucket_rows)


def mark_on_duty_periods(seq: Sequence) -> DataFrame:
    """Adds ``keep``: on-duty rows, one row before each start and two rows after each period.

    With ``o = onduty``: ``o = 1``; or ``o = 0`` and the previous or next row has ``o = 1``; or
    the previous row has ``o = 0`` and the one before it ``o = 1``. A missing neighbour never
    matches.
    """
    n = neighbours(seq, ["onduty"], before=2, after=1)
    o, p1, p2, n1 = (F.col("onduty"), F.col("prev1_onduty"), F.col("prev2_onduty"),
                     F.col("next1_onduty"))
    keep = ((o == 1)
            | ((o == 0) & ((p1 == 1) | (n1 == 1)))
            | ((p1 == 0) & (p2 == 1)))
    return n.withColumn("keep", F.coalesce(keep, F.lit(False)))


def mark_on_duty_context(seq: Sequence) -> DataFrame:
    """Adds ``keep``: on-duty rows plus exactly one row before and one after each period."""
    n = neighbours(seq, ["onduty"], before=1, after=1)
    o, p1, n1 = F.col("onduty"), F.col("prev1_onduty"), F.col("next1_onduty")
    keep = (o == 1) | ((o == 0) & ((p1 == 1) | (n1 == 1)))
    return n.withColumn("keep", F.coalesce(keep, F.lit(False)))


def duty_transitions(seq: Sequence) -> DataFrame:
    """One row per transition: 'start' (on duty at the file's first row or after an off-duty
    row) or 'end' (off duty after an on-duty row)."""
    n = neighbours(seq, ["onduty"], before=1, after=0)
    o, p1 = F.col("onduty"), F.col("prev1_onduty")
    kind = (F.when((o == 1) & (~F.col("_has_prev1") | (p1 == 0)), F.lit("start"))
            .when((o == 0) & (p1 == 1), F.lit("end")))
    return (n.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("source_file", "seq", "kind", "ts_ms"))


def duty_period_spans(seq: Sequence) -> DataFrame:
    """One row per maximal stretch of on-duty rows: its number within the file, first and last
    row, their times, and its length."""
    n = neighbours(seq, ["onduty"], before=1, after=0)
    start = (F.col("onduty") == 1) & (~F.col("_has_prev1")
                                      | F.coalesce(F.col("prev1_onduty") != 1, F.lit(True)))
    n = n.withColumn("_start", F.when(start, 1).otherwise(0))
    numbered = group_scan(seq, n, F.col("_start"), "period", "sum")
    on = numbered.filter(F.col("onduty") == 1)
    first = F.struct(F.col(GPOS), F.col("seq"), F.col("ts_ms"))
    return (on.groupBy("source_file", "period")
            .agg(F.min(first).alias("_f"), F.max(first).alias("_l"), F.count("*").alias("n_rows"))
            .select("source_file", F.col("period").cast("int").alias("period"),
                    F.col("_f.seq").alias("start_seq"), F.col("_l.seq").alias("end_seq"),
                    F.col("_f.ts_ms").alias("start_ts_ms"), F.col("_l.ts_ms").alias("end_ts_ms"),
                    F.col("n_rows").cast("long").alias("n_rows")))


def retention_by_file(files: DataFrame, rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (category, file) of ``files`` with any ``rows``: rows in, rows kept and the percentage
    kept. ``kept`` has the rows of each category that passed the cut."""
    rows_in = rows.groupBy("source_file").agg(F.count("*").alias("rows_in"))
    left = kept.groupBy(F.col("category").alias("_category"), F.col("source_file").alias("_file")).agg(
        F.count("*").alias("_kept"))
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("source_file") == F.col("_file"))
    rows_kept = F.coalesce("_kept", F.lit(0)).cast("long")
    return (files.join(rows_in, "source_file").join(left, same, "left")
            .select("category", "source_file", F.col("rows_in").cast("long"), rows_kept.alias("rows_kept"),
                    (F.lit(100.0) * rows_kept / F.col("rows_in")).alias("pct_kept")))


def reading_gaps(rows: DataFrame, longer_than_ms: int = 30_000) -> DataFrame:
    """Per file, pairs of readings that follow each other in time with a longer gap between them.
    Readings without a positive time are left out."""
    seq = sequence(rows.filter(F.col("ts_ms") > 0), ["source_file"], [F.col("ts_ms").asc(), F.col("seq").asc()])
    gap = F.col("ts_ms") - F.col("prev1_ts_ms")
    return (neighbours(seq, ["ts_ms", "seq"], before=1, after=0).filter(gap > longer_than_ms)
            .select("source_file", F.col("prev1_ts_ms").alias("start_ts_ms"), F.col("ts_ms").alias("end_ts_ms"),
                    gap.alias("gap_ms"), F.col("prev1_seq").alias("start_seq"), F.col("seq").alias("end_seq")))


def fleet_demand(periods: DataFrame) -> DataFrame:
    """For how long at least 1, 2, ... vehicles of a category were on duty at once, and since when.

    ``periods`` has ``category``, ``start_ts_ms`` and ``end_ts_ms`` of each vehicle's duty periods, which
    don't overlap. Periods without a length don't count.
    """
    ends = F.array(F.struct(F.col("start_ts_ms").alias("ts_ms"), F.lit(1).alias("change")),
                   F.struct(F.col("end_ts_ms").alias("ts_ms"), F.lit(-1).alias("change")))
    changes = (periods.where(F.col("end_ts_ms") > F.col("start_ts_ms")).select("category", F.explode(ends).alias("e"))
               .groupBy("category", "e.ts_ms").agg(F.sum("e.change").alias("change")))
    seq = sequence(changes, ["category"], [F.col("ts_ms").asc()])
    rows = group_scan(seq, neighbours(seq, ["ts_ms"], before=0, after=1), F.col("change"), "n_now")
    exact = rows.where("n_now > 0").groupBy("category", "n_now").agg(
        F.sum(F.col("next1_ts_ms") - F.col("ts_ms")).alias("ms"), F.min("ts_ms").alias("since"))
    # One row per number of vehicles at most: few enough for a window.
    more = Window.partitionBy("category").orderBy(F.col("n_now").desc())
    fewer = F.coalesce(F.lead("n_now").over(more), F.lit(0))
    return exact.select("category", F.sum("ms").over(more).alias("duration_ms"), F.min("since").over(more).alias("first_ts_ms"),
                        F.sequence(fewer + 1, F.col("n_now")).alias("numbers")).select(
        "category", F.explode("numbers").alias("n_vehicles"), "duration_ms", "first_ts_ms")


__all__ = ["file_sequence", "mark_on_duty_periods", "mark_on_duty_context", "duty_transitions",
           "fleet_demand", "duty_period_spans", "reading_gaps", "retention_by_file", "POS"]
