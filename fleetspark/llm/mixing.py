"""Sampling documents so that sources, languages and topics reach target shares of all words.

The words of each combination of the three are counted, and iterative proportional fitting scales
these counts in turn to the target of each column until all fit at once. A combination's scaled
count over the true one, times the sample's rate, is how often each of its documents is expected in
the sample. Above 1 documents are repeated, so a rare combination reaches its share without making
the rest of the sample smaller. Everything is DataFrame operations, and only combinations, never
documents, take part in the fitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.columns import free_name
from fleetspark.session import checkpoint

# A target: shares by value, or an exponent that evens out the natural shares (1 keeps them).
Target = dict[str, float] | float


def fit_mixture(docs: DataFrame, targets: dict[str, Target], words: Column,
                tolerance: float = 0.002, max_rounds: int = 60) -> DataFrame:
    """``factor`` (scaled over true words) of each combination of the target columns.

    Values that a target doesn't name, nulls included, share what the named ones have by nature.
    Shares are taken relative to their sum. Combinations without words get the factor 1.
    """
    names = list(targets)
    cells = checkpoint(docs.select(*names, words.alias("words")).groupBy(*names)
                       .agg(F.sum("words").cast("double").alias("words")))
    all_words = cells.agg(F.sum("words")).first()[0] or 0.0
    full = cells.where("words > 0").withColumn("scaled", F.col("words"))
    for name, target in targets.items():
        full = full.withColumn(f"goal_{name}", _goal(name, target, all_words))
    for name in names:
        # Each value's goal once, over the sum of the goals of all values.
        rank = F.row_number().over(Window.partitionBy(name).orderBy(*names))
        full = full.withColumn("once", F.when(rank == 1, F.col(f"goal_{name}")))
        total = full.agg(F.sum("once")).first()[0]
        full = full.withColumn(f"goal_{name}", F.col(f"goal_{name}") / F.lit(total or 1.0)).drop("once")
    for _ in range(0, max_rounds, 4):
        for _ in range(4):
            for name in names:
                now = F.sum("scaled").over(Window.partitionBy(name))
                full = full.withColumn("scaled", F.col("scaled") * F.col(f"goal_{name}") * all_words / now)
        full = checkpoint(full)
        off = [F.max(F.abs(F.col(f"at_{n}") / (F.col(f"goal_{n}") * all_words) - 1)) for n in names]
        at = full.select("*", *[F.sum("scaled").over(Window.partitionBy(n)).alias(f"at_{n}") for n in names])
        if all(x is None or x < tolerance for x in at.agg(*off).first()):
            break
    return full.select(*names, (F.col("scaled") / F.col("words")).alias("factor")).union(
        cells.where("coalesce(words, 0) <= 0").select(*names, F.lit(1.0)))


def _goal(name: str, target: Target, all_words: float) -> Column:
    own = F.sum("words").over(Window.partitionBy(name))
    if not isinstance(target, dict):
        return F.pow(own, F.lit(float(target)))
    share = F.lit(None).cast("double")
    for value, weight in target.items():
        share = F.when(F.col(name) == value, F.lit(float(weight))).otherwise(share)
    return F.coalesce(share / sum(target.values()), own / F.lit(all_words))


def sample_mixture(docs: DataFrame, factors: DataFrame, rate: float | None = None, seed: int = 42) -> DataFrame:
    """``docs`` with ``probability`` (of being in the sample), ``repeats`` (how often it is there) and
    ``sampled`` (at least once).

    ``rate`` is the sample's number of words over that of ``docs``. Without one, the sample is the
    largest that repeats no document; a single rare combination can make that very small.
    The draw depends on the id, the seed and, without an id, the text, so a repeated task or run
    takes the same documents.
    """
    if rate is None:
        rate = 1 / (factors.agg(F.max("factor")).first()[0] or 1.0)
    names = [c for c in factors.columns if c != "factor"]
    own = {c: free_name(docs, f"_{c}") for c in factors.columns}
    cells = factors.select(*[F.col(c).alias(name) for c, name in own.items()])
    same = [F.col(c).eqNullSafe(F.col(own[c])) for c in names]
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text").cast("string"), F.lit(""))
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    expected = F.col(own["factor"]) * rate
    repeats = F.floor(expected) + (draw < expected - F.floor(expected)).cast("long")
    joined = docs.drop("probability", "repeats", "sampled").join(cells, same, "left")
    joined = joined.withColumn("probability", F.least(expected, F.lit(1.0))).withColumn("repeats", repeats)
    return joined.withColumn("sampled", F.col("repeats") > 0).drop(*cells.columns)


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def text_form(text: str = "text") -> Column:
    """A coarse topic for texts that come without one: by length."""
    length = F.coalesce(F.length(F.col(text).cast("string")), F.lit(0))
    return (F.when(length < 1000, "note").when(length < 4000, "article").otherwise("long read"))
