"""From raw documents to a training mixture, in five stages.

Each stage takes what the one before kept, as a table written and read again, so a failed run
loses one stage at most and no stage's plan contains an earlier one. Ids may be missing or
repeated: stages that compare documents give each row a key of its own and drop rows by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.columns import free_name
from fleetspark.llm.contamination import find_contamination
from fleetspark.llm.exact_copies import exact_copies
from fleetspark.llm.jobs import MIXTURE_RATE, QUALITY_THRESHOLD, quality_model, with_topics
from fleetspark.llm.mixing import fit_mixture, sample_mixture, word_count
from fleetspark.llm.near_copies import near_copies
from fleetspark.llm.quality import score_quality
from fleetspark.session import checkpoint
from fleetspark.tables import read_table


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key for each row, stored so that every later read finds the same keys, and
    the key's name."""
    key = free_name(docs, "_row")
    return checkpoint(docs.withColumn(key, F.monotonically_increasing_id())), key


def _by_key(keyed: DataFrame, key: str) -> DataFrame:
    """The texts, with the row keys as their ids."""
    return keyed.select(F.col(key).alias("doc_id"), "text")


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    return keyed.join(dropped.select(F.col("row").alias(key)), key, "left_anti").drop(key)


def _one_per_group(keyed: DataFrame, key: str, found: DataFrame, group: str, stays: Column) -> DataFrame:
    """``keyed`` with only the row ``stays`` of each group; ``found`` has the groups by row key."""
    groups = found.select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
    rows = checkpoint(keyed.select(F.col(key).alias("row"), "doc_id").join(groups, "row"))
    return _without(keyed, key, rows.join(rows.groupBy("group").agg(stays.alias("row")), "row", "left_anti"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A null text is judged like an empty one."""
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "_score")
    return score_quality(docs, model, score).where(F.col(score) >= QUALITY_THRESHOLD).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id. The whole table is
    one delivery here, looked up against the older half of its ids. Null and empty texts are equal."""
    keyed, key = _with_keys(docs)
    middle = keyed.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0] or 0
    new = F.coalesce(F.col("doc_id") > middle, F.lit(True))
    found = exact_copies(_by_key(keyed.where(~new), key), _by_key(keyed.where(new), key))
    # A missing id sorts below all others.
    return _one_per_group(keyed, key, found, "keep_id", F.max_by("row", F.struct("doc_id", "row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id. Texts without
    words are alike to none and stay."""
    keyed, key = _with_keys(docs)
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    return _one_per_group(keyed, key, near_copies(_by_key(keyed, key)), "component_id", first)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage. Null and empty texts have none and stay."""
    keyed, key = _with_keys(docs)
    found = find_contamination(_by_key(keyed, key), read_table(spark, data_dir, "benchmark"))
    return _without(keyed, key, found.where(F.size("hits") > 0).select(F.col("doc_id").alias("row")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares, if each document is
    taken ``repeats`` times. Null values of the three count as one value each. Texts without words don't
    change the shares and are drawn like others."""
    docs, targets = with_topics(docs)
    factors = fit_mixture(docs, targets, word_count())
    return sample_mixture(docs, factors, MIXTURE_RATE).where("sampled").drop("sampled")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
