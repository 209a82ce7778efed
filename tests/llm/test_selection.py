"""The quality classifier, the training mixture and the whole pipeline."""

import random

import corpus_pipeline
from fleetspark.llm.mixing import fit_mixture, sample_mixture, word_count
from fleetspark.llm.quality import fit_quality, score_quality
from pyspark.sql import functions as F
from tests.llm.rows import documents, prose


def _junk(rnd, n):
    return " ".join(rnd.choice(["$$$", "|||", "BUY", "now!!!", "###"]) + str(rnd.randrange(99)) for _ in range(n))


def test_quality_on_held_out_rows(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(prose(rnd, 60)) if i % 2 else _junk(rnd, 60)) for i in range(800)]
    odd = [(None, "x"), (900, None), (901, ""), (902, "a" * 500_000), (902, "b")]
    docs = documents(spark, rows + odd)
    labels = spark.createDataFrame([(i, i % 2, "t") for i in range(400)] + [(None, 1, "t"), (3, None, "t")],
                                   "doc_id long, quality int, text string")
    scored = score_quality(docs, fit_quality(docs, labels)).select("doc_id", "score").collect()
    assert len(scored) == len(rows + odd) and all(0 <= r["score"] <= 1 for r in scored)
    held = [r for r in scored if r["doc_id"] is not None and 400 <= r["doc_id"] < 800]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in held) > 0.97 * len(held)
    unlabelled = score_quality(docs, fit_quality(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r["score"] for r in unlabelled] == [0.5]


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(prose(rnd, rnd.randrange(1, 90))), rnd.choice("aaaaaab"), rnd.choice(["en", "en", "de", None]))
            for i in range(4000)] + [(None, None, None, "en"), (9000, "", "c", "xx")]
    docs = spark.createDataFrame([(*r, 0.5, "f") for r in rows],
                                 "doc_id long, text string, source string, lang string, probability double, factor string")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.3, "de": 0.7}}
    out = sample_mixture(docs, fit_mixture(docs, targets, word_count())).withColumn("n", word_count())
    assert out.count() == len(rows) and out.where("probability is null or probability > 1.000001").count() == 0
    weight = F.sum(F.col("n") * F.col("probability"))
    by_source = {r["source"]: r["w"] for r in out.groupBy("source").agg(weight.alias("w")).collect()}
    by_lang = {r["lang"]: r["w"] for r in out.groupBy("lang").agg(weight.alias("w")).collect()}
    assert abs(by_source["a"] / by_source["b"] - 1) < 0.02
    assert abs(by_lang["de"] / by_lang["en"] - 7 / 3) < 0.05
    drawn = out.where("sampled").agg(F.sum("n")).first()[0]
    assert abs(drawn / sum(by_source[s] or 0 for s in by_source) - 1) < 0.1


def test_a_rare_source_leaves_the_mixture_its_size(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(prose(rnd, 50)), f"s{i % 4}") for i in range(2000)] + [(5000, " ".join(prose(rnd, 20)), "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = sample_mixture(docs, fit_mixture(docs, {"source": 0.5}, word_count()), 1.0).withColumn("n", word_count())
    words = {r["source"]: r["w"] for r in out.groupBy("source").agg(F.sum(F.col("n") * F.col("repeats")).alias("w")).collect()}
    assert abs(sum(words.values()) / 100_020 - 1) < 0.02
    assert abs(words["rare"] / words["s0"] / (20 / 25_000) ** 0.5 - 1) < 0.1
    assert out.where("sampled").count() > 1900


def test_mixture_evens_out_given_topics(spark, tmp_path):
    rnd = random.Random(6)
    rows = [(i, " ".join(prose(rnd, 50)), "en", "a", "law" if i % 10 else "art") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    out = corpus_pipeline.mix(spark, docs, str(tmp_path)).groupBy("topic").agg(F.sum("repeats").alias("n"))
    n = {r["topic"]: r["n"] for r in out.collect()}
    assert n.keys() == {"law", "art"} and abs(n["law"] / n["art"] - 3) < 0.3


def test_stages_drop_rows_with_missing_or_repeated_ids(spark, tmp_path):
    rnd = random.Random(5)
    a, b, c, passage = (" ".join(prose(rnd, 100)) for _ in range(4))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, str(tmp_path)).collect()))

    copies = [(None, a), (1, a), (1, a), (None, b), (None, b), (2, c), (2, a), (9, c)]
    assert left(corpus_pipeline.drop_exact_copies, copies) == sorted([(2, a), (0, b), (9, c)])
    near = [(None, a + " x"), (4, a), (3, a + " y"), (3, a + " y"), (None, b), (None, b), (3, c)]
    assert left(corpus_pipeline.drop_near_copies, near) == sorted([(3, a + " y"), (0, b), (3, c)])
    leaks = [(5, a), (5, f"{b} {passage}"), (None, passage), (None, c)]
    assert left(corpus_pipeline.drop_benchmark_passages, leaks) == sorted([(5, a), (0, c)])


def test_pipeline(spark, tmp_path):
    rnd = random.Random(3)
    clean = {i: prose(rnd, 150) for i in range(300)}
    clean[7] = clean[3]
    clean[12] = [*clean[11][:-2], "another", "end"]
    passage = prose(rnd, 30)
    clean[20] = clean[20] + passage
    rows = [(i, " ".join(w), "en", rnd.choice("ab")) for i, w in clean.items()]
    rows += [(1000 + i, _junk(rnd, 150), "en", "a") for i in range(150)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", " ".join(passage))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source"]
    assert {r["doc_id"] for r in docs.collect()} == set(range(300)) - {3, 12, 20}
    name, mix = corpus_pipeline.STAGES[-1]
    assert 0 < mix(spark, docs, str(tmp_path)).count() <= docs.count()


def test_stages_with_odd_rows_and_clashing_columns(spark, tmp_path):
    rnd = random.Random(8)
    long = " ".join(prose(rnd, 40_000))
    rows = [(i, t, "en", s) for i, (t, s) in enumerate([(None, "a"), ("", None), (long, "a"), (long + " end", "b"), ("one", "b")])]
    own = ["_row", "_score", "_factor", "_source", "__source", "group", "row"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in own)
    docs = spark.createDataFrame([(*r, *own) for r in rows], schema)
    spark.createDataFrame([(r[0], 1) for r in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "one")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = [{0, 1, 2, 3, 4}, {1, 2, 3, 4}, {0, 1, 2, 4}, {0, 1, 2, 3}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, [*want, None]):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns[:len(docs.columns)] == docs.columns
        found = left.collect()
        assert all([r[c] for c in own] == own for r in found)
        assert ids is None or {r["doc_id"] for r in found} == ids, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
