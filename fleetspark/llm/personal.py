"""Personal data in texts, found by labelers that vote and a classifier trained on their votes.

1. Patterns find candidate spans. Those of the strict kinds (email, IP address, payment card,
   international phone number) that pass their check are always reported.
2. Four labelers vote for or against each candidate, or abstain: the strict check, a gazetteer of
   known beginnings and endings, the words before the span, and its shape.
3. Expectation maximisation over the counts of equal votes estimates how reliable each labeler is
   and how likely each combination of votes means personal data. No span has to be labelled.
4. These likelihoods train a logistic regression on features that every kind has. It decides on the
   candidates that no strict check covers: written-out emails, local phone numbers, bank accounts.

Texts are scanned once; after that only spans are read, and models are fitted to counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.spans import find_all, once
from fleetspark.session import checkpoint


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """``known`` (the gazetteer) and ``shape`` are patterns that a likely span matches. ``check``
    makes a kind strict: what passes is reported, what fails is used for training only."""

    name: str
    pattern: str
    known: str
    shape: str
    check: Callable[[Column], Column] | None = None


# Where a run of characters can't match from its start, it can't from later on: patterns that begin
# with such a run look behind, so that a long run isn't tried from each of its characters.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_DOMAINS = r"(?i)[.\x20)\]](com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|ch|at)$"
_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"

KINDS = (
    Kind("email", _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _DOMAINS, r"^.{6,60}$",
         lambda v: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"^(?!0|127\.|255\.)", r"^(?!.*\.0[0-9])",
         lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255)),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|65)", r"^[0-9\x20-]{15,19}$",
         lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+(1|3[0-9]|4[0-9])", r"^[^.]{11,20}$",
         lambda v: F.length(_digits(v)).between(9, 15)),
    Kind("written_email", _LOCAL + r"\x20?[\[(](?i:at)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)"
         r"[A-Za-z0-9-]++)++", _DOMAINS, r"^.{6,70}$"),
    Kind("local_phone", r"(?<![0-9A-Za-z+.,/-])\(?[0-9]{3,5}\)?[\x20/-][0-9]{3}[\x20-][0-9]{4}(?![0-9A-Za-z-])",
         r"^\(?(0|[2-9])", r"^.{12,16}$"),
    Kind("bank_account", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){3,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
         f"^({_COUNTRIES})", r"^..[0-9\x20]{13,}$"),
)

# Words shortly before a span that speak for personal data, and those that speak for other numbers.
_FOR = r"(?i)\b(e-?mail|contact|kontakt|contacto|write to|phone|tel|telefon|call|fax|mobile?|card|visa|karte|carte|" \
       r"tarjeta|iban|konto|cuenta|compte|ip|address|adresse)\b[^\n]{0,15}$"
_AGAINST = r"(?i)(\b(version|release|build|isbn|issn|order|invoice|article|part|serial|page|section|no|nr)\b[\x20.:#]*|[$€£#+]\x20?)$"

VOTERS = ("strict", "known", "context", "shape")
_FEATURES = ("known", "context", "shape", "length")
_SPAN = "struct<start:int,rank:int,end:int,kind:string>"
_ROUNDS = 40


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` per document: structs of ``start``, ``rank`` (place of the kind in
    ``KINDS``), ``end`` and ``kind``, in code points, sorted.

    Candidates without a strict check are reported from the likelihood ``least`` on. A null text is
    empty. Rows that share an id, or have none, are judged one by one. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = checkpoint(docs.select("doc_id", text.alias("text")).select("doc_id", F.concat(
        *[_candidates(F.col("text"), rank, kind) for rank, kind in enumerate(KINDS)]).alias("found")))
    likely = _classifier(found, least)
    reported = F.filter("found", lambda s: (s["strict"] == 1) | ((s["strict"] == 0) & likely(s)))
    return found.select("doc_id", F.array_sort(F.transform(reported, lambda s: F.struct(
        s["start"], s["rank"], s["end"], s["kind"]).cast(_SPAN))).alias("spans"))


def _vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


def _candidates(text: Column, rank: int, kind: Kind) -> Column:
    def judged(m: Column) -> Column:
        value, before = m["value"], m["before"]
        return F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
            (_vote(kind.check(value)) if kind.check else F.lit(0)).alias("strict"),
            _vote(value.rlike(kind.known)).alias("known"),
            F.when(before.rlike(_AGAINST), -1).when(before.rlike(_FOR), 1).otherwise(0).alias("context"),
            _vote(value.rlike(kind.shape)).alias("shape"),
            F.floor(F.log2(F.length(value))).cast("int").alias("length"))

    found = find_all(text, kind.pattern)
    if not kind.check:
        # The rest of an international number isn't a local one.
        found = F.filter(found, lambda m: ~m["before"].rlike(r"\+[0-9\x20().-]*$"))
    elif kind.name == "card":
        # Short numbers say nothing about cards.
        found = F.filter(found, lambda m: F.length(m["value"]) >= 12)
    return F.transform(found, judged)


def _classifier(found: DataFrame, least: float) -> Callable[[Column], Column]:
    """Whether a candidate is personal data, as a formula over its features."""
    features = sorted({*VOTERS, *_FEATURES})
    # One row per combination of votes and length class: a few thousand at most.
    counts = checkpoint(found.select(F.explode("found").alias("s")).groupBy(*[F.col(f"s.{f}").alias(f) for f in features])
                        .agg(F.count("*").cast("double").alias("n")))
    if counts.isEmpty():
        return lambda span: F.lit(False)
    share = counts.withColumn("rates", _reliabilities(counts).scalar()).withColumn(
        "yes", _likelihood(lambda v: F.col(v), F.col("rates")))
    rows = share.select(*features, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("yes")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("yes"))).alias("weight")))).alias("x"))
    rows = VectorAssembler(inputCols=[*_FEATURES], outputCol="features").transform(rows.select(*features, "x.*"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(rows.coalesce(1))
    weights = [*zip(_FEATURES, model.coefficients.toArray().tolist())]

    def likely(span: Column) -> Column:
        odds = F.lit(float(model.intercept))
        for name, weight in weights:
            odds = odds + span[name] * F.lit(weight)
        return 1 / (1 + F.exp(-odds)) >= least
    return likely


def _likelihood(vote: Callable[[str], Column], rates: Column) -> Column:
    """Chance that votes stand for personal data; ``rates`` has the overall share, then how often
    each voter is right."""
    odds = F.ln(rates[0] / (1 - rates[0]))
    for i, name in enumerate(VOTERS):
        odds = odds + vote(name) * F.ln(rates[i + 1] / (1 - rates[i + 1]))
    return 1 / (1 + F.exp(-odds))


def _reliabilities(counts: DataFrame) -> DataFrame:
    """One row with ``rates``, estimated by expectation maximisation.

    All rounds are one expression over the list of vote combinations, of which there are 81 at
    most. A few imagined votes keep rates off 0 and 1.
    """
    votes = counts.groupBy(*VOTERS).agg(F.sum("n").alias("n"))
    listed = votes.agg(F.collect_list(F.struct(*VOTERS, "n")).alias("votes"))

    def total(rows: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda out, r: out + value(r))

    def improved(rates: Column, _) -> Column:
        rows = F.transform("votes", lambda v: F.struct(
            *[v[name].alias(name) for name in VOTERS], v["n"].alias("n"),
            _likelihood(lambda name: v[name], rates).alias("yes")))
        return once(rows, lambda r: F.array(share(r), *[right(r, name) for name in VOTERS]))

    def share(rows: Column) -> Column:
        return (total(rows, lambda r: r["n"] * r["yes"]) + 1) / (total(rows, lambda r: r["n"]) + 2)

    def right(rows: Column, name: str) -> Column:
        agreed = total(rows, lambda r: r["n"] * F.when(r[name] == 1, r["yes"]).when(r[name] == -1, 1 - r["yes"]).otherwise(0.0))
        return (agreed + 8) / (total(rows, lambda r: r["n"] * F.abs(r[name])) + 10)

    start = F.array(F.lit(0.5), *[F.lit(0.8) for _ in VOTERS])
    return listed.select(F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, improved).alias("rates"))
