"""Secrets in a history of texts, with a ledger of what was scanned before.

Every text version is known by the SHA-256 of its content, its blob. The ledger lists, for each
blob, the rules (with their versions) that have been run over it and the spans they found. A scan
reads only texts of blobs that lack a rule, one text per blob, and runs only the missing rules.
The findings are then joined back to every path that has the blob. So neither a copy, nor a
restored old version, nor a second run costs another scan; a changed rule costs a scan by that
rule alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.spans import find_all
from fleetspark.session import checkpoint


@dataclass(frozen=True)
class Rule:
    """A Java pattern whose matches count if ``group`` has at least ``least`` characters. Raise
    ``version`` with every change, so that known blobs are scanned again."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
    Rule("vendor_key", r"(?:gh[opsu]_|xox[abp]-|sk_live_)[A-Za-z0-9-]+", 24),
)

_SPANS = "array<struct<start:int,end:int,rule:string>>"


def scan_history(versions: DataFrame, ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """New ledger entries, and the findings of every version.

    ``versions`` has a ``path`` (of any type that sorts) and a ``text``; a path may have several
    versions. The entries (``blob``, ``rules``, ``spans``) are to be appended to the ledger that
    the next call gets. The findings have one row per version: ``path``, ``blob`` and ``spans``, an
    array of ``start``, ``rank`` (place of the rule), ``end`` and ``kind``, in code points, sorted.
    A null text is empty and has no spans. Rows without a path are scanned and returned like
    others. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = versions.select("path", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    paths = checkpoint(texts.select("path", "blob"))

    names = F.array(*[F.lit(r.name) for r in rules])
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path")).withColumn("missing", names)
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        missing = F.array_except("missing", F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("missing", missing).where(F.size("missing") > 0)
    todo = blobs.select(F.col("blob").alias("_blob"), F.col("path").alias("_path"), "missing")
    # The table of ids is the small side: hashed, so that the texts needn't be sorted.
    unseen = texts.join(todo.hint("shuffle_hash"),
                        (F.col("blob") == F.col("_blob")) & F.col("path").eqNullSafe(F.col("_path")))
    entries = checkpoint(unseen.select("blob", F.col("missing").alias("rules"),
                                       _scan(F.col("text"), F.col("missing"), rules).alias("spans")))

    known = entries if ledger is None else ledger.select(entries.columns).union(entries)
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    current = F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(names, s["rule"]))
    found = known.where(F.size("spans") > 0).groupBy("blob").agg(F.array_sort(F.array_distinct(
        F.transform(current, lambda s: F.struct(
            s["start"].alias("start"), ranks[s["rule"]].alias("rank"), s["end"].alias("end"),
            F.substring_index(s["rule"], "@", 1).alias("kind"))))).alias("spans"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
    return entries, paths.join(found, "blob", "left").select("path", "blob", spans.alias("spans"))


def _scan(text: Column, missing: Column, rules: tuple[Rule, ...]) -> Column:
    def spans(rule: Rule) -> Column:
        found = find_all(text, rule.pattern)
        kept = F.filter(found, lambda m: F.length(
            F.regexp_extract(m["value"], rule.pattern, rule.group) if rule.group else m["value"]) >= rule.least)
        named = F.transform(kept, lambda m: F.struct(m["start"], m["end"], F.lit(rule.name)))
        return F.when(F.array_contains(missing, rule.name), named.cast(_SPANS)).otherwise(F.array().cast(_SPANS))

    return F.concat(*[spans(rule) for rule in rules])
