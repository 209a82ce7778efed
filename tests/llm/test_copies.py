"""Near copies, exact copies and repeated passages against brute-force versions."""

import hashlib
import random
from collections import defaultdict

from fleetspark.llm import near_copies as near
from fleetspark.llm.exact_copies import exact_copies
from fleetspark.llm.near_copies import near_copies
from fleetspark.llm.passages import remove_repeated_passages
from tests.llm.rows import SPACED, documents, prose


def _set(text, shingle):
    words = SPACED.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    n = min(shingle, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_near_copies(spark):
    rnd = random.Random(1)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "two Words"), (904, "TWO words"), (905, "É é"), (906, "é é")]
    for group in range(12):
        words = prose(rnd, rnd.choice([30, 80, 300]))
        for copy in range(5):
            own = list(words)
            for _ in range(rnd.randrange(len(own) // 12)):
                own[rnd.randrange(len(own))] = f"x{rnd.random()}"
            rows.append((group * 10 + copy, " ".join(own)))
    rows.append((907, " ".join(prose(rnd, 60_000))))
    rows += [(1000 + i, rows[20][1]) for i in range(5)]
    for shingle, own in ((4, [4]), (5, [])):
        sets = {i: _set(t, shingle) for i, t in rows}
        group = {i: i for i in sets}
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted([group[a], group[b]])
                    group = {i: low if g == high else g for i, g in group.items()}
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
               for r in near_copies(documents(spark, rows), *own).collect()}
        assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    odd = near_copies(documents(spark, [(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")])).collect()
    assert sorted((r["component_id"] or 0, r["kept"]) for r in odd) == [(0, True), (1, True), (1, True)]
    words = prose(rnd, 100)
    changed = " ".join([*words[:-1], "other"])
    shared = near_copies(documents(spark, [(5, " ".join(words)), (5, None), (5, " "), (6, changed), (6, "")])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in shared if r["n_shingles"]} == {(5, 5), (6, 5)}
    assert near_copies(documents(spark, [])).count() == 0


def test_near_copies_of_large_groups(spark, monkeypatch):
    """Groups of many blocks: one of near copies, and one of texts that only share a long passage."""
    monkeypatch.setattr(near, "BLOCK_DOCS", 8)
    rnd = random.Random(5)
    copied, shared = prose(rnd, 120), prose(rnd, 100)
    rows = []
    for i in range(150):
        own = list(copied)
        own[rnd.randrange(len(own))] = f"x{i}"
        rows.append((i, " ".join(own)))
    for i in range(200, 320, 2):
        own = " ".join(shared + prose(rnd, rnd.choice([15, 40, 50])))
        rows += [(i, own), (i + 1, f"{own} more")]
    sets = {i: _set(t, 5) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted([group[a], group[b]])
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r["doc_id"]: r["component_id"] for r in near_copies(documents(spark, rows)).collect()} == group
    assert len(set(group.values())) > 20


def test_exact_copies(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["", None, "a", "A", "a ", "é", "x" * 200_000, f"own {i}"])) for i in range(300)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).digest()) for i, t in rows}
    old, new = documents(spark, rows[:170]), documents(spark, rows[170:])
    for stored, delivery in ((old, new), (old.limit(0), old.union(new)), (old.union(new), old.limit(0))):
        found = exact_copies(stored, delivery).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], bytes(r["digest"])) for r in found} == want
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    odd = exact_copies(documents(spark, [(None, "a")]), documents(spark, [(3, "a"), (None, "b")])).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["kept"]) for r in odd) == [
        ("3", "3", True), ("None", "3", False), ("None", "None", True)]


def test_repeated_passages(spark):
    rnd = random.Random(3)
    shared = [prose(rnd, n) for n in (49, 50, 51, 120, 400)]
    rows = [(800, None), (801, ""), (802, " ".join(["again"] * 130)), (803, " ".join(["again"] * 60))]
    for i in range(60):
        parts = [prose(rnd, rnd.randrange(80)) for _ in range(3)]
        parts.insert(1, rnd.choice(shared)[rnd.randrange(3):])
        rows.append((i, rnd.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    words = {i: SPACED.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    want = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 49):
            if first[tuple(own[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        want[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    got = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert any(w[1] for w in want.values())
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_shuffle_texts_once(spark, tmp_path):
    rnd = random.Random(4)
    passage = " ".join(prose(rnd, 60))
    documents(spark, [(i, f"{i} {passage}") for i in range(40)]).write.parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
        assert sum(r["n_removed"] > 0 for r in cut.collect()) == 39
        assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
