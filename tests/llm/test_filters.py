"""URL rules and lists, archive audits, benchmark passages."""

import random
import re

from fleetspark.llm import contamination
from fleetspark.llm.contamination import find_contamination
from fleetspark.llm.fixity import audit, build_tree
from fleetspark.llm.url_filter import build_cascade, host_and_path, longest_rule, mark_listed
from pyspark.sql import functions as F
from tests.llm.rows import documents, prose


def test_cascade_is_exact_on_its_universe(spark):
    keys = [f"host{i}.example" for i in range(4000)] + [""]
    listed = set(random.Random(1).sample(keys, 900))
    universe = spark.createDataFrame([(k, 1) for k in [*keys, None, keys[0]]], "key string, shard int")
    chosen = spark.createDataFrame([(k,) for k in [*listed, None]], "key string")
    for most in (10_000, 200):
        cascade = build_cascade(chosen, universe, most)
        assert (cascade.shards > 1) == (most == 200) and len(cascade.words) > 1
        got = mark_listed(universe, "key", cascade).collect()
        assert len(got) == len(keys) + 2
        assert all(r["listed"] == (r["key"] in listed) for r in got)
    nothing = build_cascade(chosen.limit(0), universe)
    assert mark_listed(universe, "key", nothing).where("listed").count() == 0


def test_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    cases = {"http://A.Example.org/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/"),
             "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
             "x://notexample.org/es/": ("notexample.org", "/es/", "org/"), "http://example.org?/es/": ("example.org", "", None),
             "no scheme/es/": ("", "", None), None: ("", "", None), "a://b://c/d": ("b:", "//c/d", None)}
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = host_and_path(F.col("url"))
    got = urls.select("url", host.alias("h"), path.alias("p")).withColumn("r", longest_rule(F.col("h"), F.col("p"), rules))
    assert {r["url"]: (r["h"], r["p"], r["r"]) for r in got.collect()} == cases


def test_audit_finds_damaged_records(spark):
    rows = [(f"f{f}", at * 300_000, f"record {f} {at}") for f in range(4) for at in range(40)]
    rows += [(None, 5, "x"), ("f0", None, None), ("f1", 0, "record 1 0")]
    changed = [r if r[:2] != ("f2", 900_000) else (*r[:2], "other") for r in rows if r[:2] != ("f3", 0)]
    changed.append(("f9", 7, "new"))
    trees = [build_tree(spark.createDataFrame([(*r, 1) for r in x], "file string, offset long, record string, at int"))
             for x in (rows, changed, rows[::-1])]
    assert {tuple(r) for r in audit(trees[0], trees[1]).collect()} == {
        ("f2", 900_000, "changed"), ("f3", 0, "missing"), ("f9", 7, "added")}
    assert audit(trees[0], trees[2]).count() == 0
    empty = build_tree(spark.createDataFrame([], "file string, offset long, record binary"))
    assert audit(empty, trees[0]).where("damage = 'added'").count() == len({r[:2] for r in rows})


def test_benchmark_passages(spark, monkeypatch):
    matchers = contamination._matchers
    rnd = random.Random(4)
    items = [(f"i{i}", " ".join(prose(rnd, rnd.choice([1, 3, 9, 10, 30]), 300))) for i in range(40)]
    items += [("i3", "again again again again again again again again again again again"), (None, "w1"), (None, "only in a row without an id"), ("n", None), ("e", " . ")]
    rows = [(900, None), (901, ""), (902, "again " * 700), (903, ", ".join(prose(rnd, 30_000, 300)))]
    for i in range(60):
        parts = prose(rnd, rnd.randrange(40)), rnd.choice(items)[1] or "", prose(rnd, rnd.randrange(40))
        rows.append((i, f"{'-'.join(parts[0])} {parts[1].upper()}! {' '.join(parts[2])}"))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).update([item] if item else [])
    want = {}
    for i, text in rows:
        own, hit, of = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if (found := windows.get(tuple(own[at:at + size]))) is not None:
                    hit.update(range(at, at + size))
                    of |= found
        want[i] = (len(own), sorted(hit), sorted(of))
    benchmark = spark.createDataFrame([(*x, "b") for x in items], "item_id string, text string, hits string")
    for most in (500_000, 50):
        found = find_contamination(documents(spark, rows), benchmark, most).collect()
        assert {r["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in found} == want
    loaded = []
    monkeypatch.setattr(contamination, "_matchers", lambda strings: loaded.append(strings.num_rows) or matchers(strings))
    find_contamination(documents(spark, rows[:1]), benchmark, 200)
    assert len(loaded) > 1 and max(loaded) < 300
    none = find_contamination(documents(spark, rows), benchmark.limit(0))
    assert none.where(F.size("hits") > 0).count() == 0 and none.count() == len(rows)
