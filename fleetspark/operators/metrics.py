"""Classifier evaluation over scored rows ``(run_name, label, prediction, score)``.

Everything is computed from per-run counts (map-side combined aggregates), so a run with very
many rows never gathers in one task. The ROC area is exact: rows are grouped by distinct score,
and the negatives below each score come from a running sum over the scores in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.sequence import group_scans, sequence
from fleetspark.session import join_small

THRESHOLD = 0.5


def scored_rows(scores: DataFrame, readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Stored scores joined to their readings' labels; labels other than 0/1 are skipped and
    ``prediction`` is 1 where score > threshold."""
    labels = readings.select("reading_id", F.col("loaded").alias("label"))
    return (scores.select("run_name", "reading_id", "score").join(labels, "reading_id")
            .filter(F.col("label").isin(0, 1))
            .select("run_name", F.col("label").cast("int").alias("label"),
                    F.when(F.col("score") > threshold, 1).otherwise(0).alias("prediction"),
                    "score"))


def cell_counts(scored: DataFrame) -> DataFrame:
    """Per run: tn, fp, fn, tp."""
    def cell(lab, pred):
        return F.count_if((F.col("label") == lab) & (F.col("prediction") == pred))
    return scored.groupBy("run_name").agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"),
                                          cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four rows per run (label x prediction), empty cells as 0."""
    c = cell_counts(scored)
    return c.select("run_name", F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, count)")) \
        .select("run_name", F.col("label").cast("int"), F.col("prediction").cast("int"),
                F.col("count").cast("long"))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _prf(tp, fp, fn):
    p = _ratio(tp, tp + fp)
    r = _ratio(tp, tp + fn)
    f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return p, r, f


def classification_report(scored: DataFrame) -> DataFrame:
    """Per run: each class as positive in turn, accuracy, macro and weighted averages."""
    c = cell_counts(scored).select("run_name", *[F.col(k).cast("double").alias(k)
                                                 for k in ("tn", "fp", "fn", "tp")])
    p1, r1, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    p0, r0, f0 = _prf(F.col("tn"), F.col("fn"), F.col("fp"))
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    tot = s0 + s1
    m = c.select("run_name", p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
                 p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
                 tot.alias("tot"), _ratio(F.col("tp") + F.col("tn"), tot).alias("acc"))

    def w(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("tot"))

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.alias("support"))

    none = F.lit(None).cast("double")
    rows = m.select("run_name", F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("tot")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("tot")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("tot")),
    ).alias("r"))
    return rows.select("run_name", F.inline("r")).select(
        "run_name", "row_label", "precision", "recall", "f1",
        F.col("support").cast("long").alias("support"))


def positive_class_metrics(scored: DataFrame) -> DataFrame:
    c = cell_counts(scored)
    p, r, f = _prf(F.col("tp").cast("double"), F.col("fp").cast("double"),
                   F.col("fn").cast("double"))
    return c.select("run_name", f.alias("f1"), p.alias("precision_1"), r.alias("recall_1"),
                    f.alias("f1_1"))


def auc_by_rank(scored: DataFrame, score_col: str) -> DataFrame:
    """Exact ROC area per run: P(score of a positive > score of a negative), ties as 1/2."""
    per = (scored.groupBy("run_name", F.col(score_col).alias("_s"))
           .agg(F.count_if(F.col("label") == 1).alias("_p"),
                F.count_if(F.col("label") == 0).alias("_n")))
    seq = sequence(per, ["run_name"], [F.col("_s").asc()])
    run = group_scans(seq, seq.df, [(F.col("_n"), "_neg_le", "sum", False)])
    contrib = F.col("_p") * (F.col("_neg_le") - F.col("_n") + F.col("_n") * F.lit(0.5))
    agg = run.groupBy("run_name").agg(F.sum(contrib).alias("_u"), F.sum("_p").alias("_P"),
                                      F.sum("_n").alias("_N"))
    return agg.select("run_name", F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                         F.col("_u") / (F.col("_P") * F.col("_N")))
                      .alias("auc"))


def auc_from_counts(scored: DataFrame) -> DataFrame:
    """ROC area of the 0/1 predictions per run, from the four cells."""
    c = cell_counts(scored).select("run_name", *[F.col(k).cast("double").alias(k)
                                                 for k in ("tn", "fp", "fn", "tp")])
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    u = F.col("tp") * F.col("tn") + 0.5 * (F.col("tp") * F.col("fp") + F.col("fn") * F.col("tn"))
    return c.select("run_name", F.when((pos > 0) & (neg > 0), u / (pos * neg)).alias("auc"))


def roc_auc(scored: DataFrame) -> DataFrame:
    s = auc_by_rank(scored, "score").withColumnRenamed("auc", "auc_score")
    p = auc_from_counts(scored).withColumnRenamed("auc", "auc_prediction")
    return s.join(p, "run_name", "full")


def best_thresholds(scored: DataFrame) -> DataFrame:
    """Per run, the distinct score from which on predicting 1 gives the highest F1 of class 1; of
    equal ones the highest. Runs over distinct scores, not rows."""
    per = (scored.groupBy("run_name", "score")
           .agg(F.count_if(F.col("label") == 1).alias("_p"),
                F.count_if(F.col("label") == 0).alias("_n")))
    seq = sequence(per, ["run_name"], [F.col("score").asc()])
    run = group_scans(seq, seq.df, [(F.col("_p"), "_tp", "sum", True),
                                    (F.col("_n"), "_fp", "sum", True)])
    run = join_small(run, per.groupBy("run_name").agg(F.sum("_p").alias("_all")), "run_name")
    tp, fp = F.col("_tp"), F.col("_fp")
    best = F.max(F.struct((2 * tp / (tp + fp + F.col("_all"))).alias("f1"), F.col("score"),
                          _ratio(tp, tp + fp).alias("precision_1"),
                          _ratio(tp, F.col("_all")).alias("recall_1")))
    return run.groupBy("run_name").agg(best.alias("b")).select(
        "run_name", F.col("b.score").alias("threshold"), "b.f1", "b.precision_1", "b.recall_1")
