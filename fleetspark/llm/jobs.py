"""Corpus jobs over a folder of Parquet tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.boosting import Trees
from fleetspark.llm.contamination import find_contamination
from fleetspark.llm.exact_copies import exact_copies
from fleetspark.llm.fill_in_middle import fill_in_middle, restore_texts
from fleetspark.llm.mixing import Target, fit_mixture, sample_mixture, text_form, word_count
from fleetspark.llm.near_copies import near_copies
from fleetspark.llm.passages import remove_repeated_passages
from fleetspark.llm.personal import find_personal_data
from fleetspark.llm.quality import fit_quality, score_quality
from fleetspark.llm.secrets import scan_history
from fleetspark.llm.spans import spans_text
from fleetspark.llm.token_codes import read_token_codes, write_token_codes
from fleetspark.llm.url_filter import build_cascade, host_and_path, longest_rule, mark_listed
from fleetspark.session import work_dir
from fleetspark.tables import read_table

# Shares of all words in the training mixture. Sources are evened out by the square root of their
# size, so that one very large source doesn't dominate.
MIXTURE = {
    "source": 0.5,
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "topic": {"note": 0.1, "article": 0.4, "long read": 0.5},
}
# Topics that the documents come with are evened out like sources.
OWN_TOPICS = 0.5
# The mixture has as many words as the documents that it is drawn from.
MIXTURE_RATE = 1.0
# Documents that score less are rejected.
QUALITY_THRESHOLD = 0.3
# The tokenizer of the token files, in the folder TOKENIZER_DIR, and the id that closes a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Rules for pages, by host (with all subdomains) and beginning of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
# A host is put on the block list if its name has one of these words.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def held_out() -> Column:
    """One document in five, by a checksum of its id, is never used to fit the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> Trees:
    return fit_quality(docs, labels.where(~held_out()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier document also has."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group by four-word shingles, and whether it is the one that stays."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle=4)


def _newer_half(docs: DataFrame) -> Column:
    """Whether a document's id is in the upper half of the ids' range; true without an id."""
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0] or 0
    return F.coalesce(F.col("doc_id") > middle, F.lit(True))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, taking the older half of the ids as stored before."""
    docs = read_table(spark, data_dir, "documents")
    new = _newer_half(docs)
    return exact_copies(docs.where(~new), docs.where(new)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and from which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def with_topics(docs: DataFrame) -> tuple[DataFrame, dict[str, Target]]:
    """``docs`` with a ``topic``, and the mixture's targets. Only documents that come without
    topics are told apart by length instead."""
    if "topic" in [c.lower() for c in docs.columns]:
        return docs, MIXTURE | {"topic": OWN_TOPICS}
    return docs.withColumn("topic", text_form()), MIXTURE


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under the target mixture, and how often it was drawn."""
    docs, targets = with_topics(read_table(spark, data_dir, "documents"))
    factors = fit_mixture(docs, targets, word_count())
    return sample_mixture(docs, factors, MIXTURE_RATE).select(
        "doc_id", "source", "lang", "topic", word_count().alias("n_words"), "probability", "repeats", "sampled")


def _span_columns(spans: Column, strict: tuple[str, ...]) -> list[Column]:
    """Counts and a digest of the spans of strict kinds, and all spans as text."""
    own = F.filter(spans, lambda s: s["kind"].isin(*strict))
    counts = [F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in strict]
    return [*counts, F.sha2(spans_text(own), 256).alias("base_sha256"), spans_text(spans).alias("spans")]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document. The older half of the ids is scanned first, and its ledger spares
    the second scan all texts that it knows."""
    docs = read_table(spark, data_dir, "documents")
    versions = [F.col("doc_id").alias("path"), "text"]
    ledger, _ = scan_history(docs.where(~_newer_half(docs)).select(versions))
    _, found = scan_history(docs.select(versions), ledger)
    return found.select(F.col("path").alias("doc_id"), *_span_columns(F.col("spans"), ("assign", "access", "hex")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *_span_columns(F.col("spans"), ("email", "ip", "card", "phone")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page: by the longest rule that fits, else by the host block list."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    hosts = pages.select(F.col("host").alias("key")).distinct()
    blocked = hosts.where(F.col("key").rlike(rf"(^|[.-])({'|'.join(BLOCKED_WORDS)})([.-]|$)"))
    judged = mark_listed(pages, "host", build_cascade(blocked, hosts)).withColumn(
        "rule", longest_rule(F.col("host"), F.col("path"), URL_RULES))
    by_rule = F.create_map(*[F.lit(x) for rule in URL_RULES.items() for x in rule])[F.col("rule")]
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the token ids of all documents, and reads from the files where each document lies."""
    path = work_dir(spark, "token_codes")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_codes(read_table(spark, data_dir, "documents"), tokenizer_file, END_ID, path)
    return read_token_codes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    restored = restore_texts(fill_in_middle(read_table(spark, data_dir, "documents")))
    return restored.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
