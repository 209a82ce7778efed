"""Secrets and personal data against plain patterns. All credentials and numbers are made up."""

import random
import re

from fleetspark.llm import jobs
from fleetspark.llm.personal import find_personal_data
from fleetspark.llm.secrets import RULES, Rule, scan_history
from tests.llm.rows import documents

PIECES = ["password", "Token", "api_key", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCDEFGHIJ0123456789",
          "deadbeef", "0123456789abcdef", "é", "\U0001F600", "a1", "\n", "x.y", "@", ".", "-", "_", "mail", "example.com",
          "10.0.0.255", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-4567", "+", "0", "(", ")"]
SECRETS = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
           "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _texts():
    rnd = random.Random(5)
    made = ["".join(rnd.choices(PIECES, k=rnd.randrange(1, 30))) for _ in range(700)]
    return [*enumerate([*made, None, "", "a" * 300_000, "ab 10.0.0.1 " * 3000]), (None, "deadbeef" * 3), (5, "1.2.3.4")]


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _holds(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24,
            "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def _expected(text, kinds):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "", re.I if kind == "assign" else 0) if _holds(kind, m)]
    return sorted(found)


def _key(row):
    return (str(row[0]), row[1])


def test_secrets(spark):
    rows = _texts()
    docs = documents(spark, rows).drop("path").withColumnRenamed("doc_id", "path")
    _, found = scan_history(docs)
    got = sorted(((r["path"], [tuple(s) for s in r["spans"] if s["kind"] in SECRETS]) for r in found.collect()), key=_key)
    assert got == sorted(((i, _expected(t, SECRETS)) for i, t in rows), key=_key)


def test_ledger_scans_only_what_is_new(spark):
    key = "deadbeef" * 4
    first = spark.createDataFrame([("a", key), ("b", "nothing"), ("c", key)], "path string, text string")
    entries, _ = scan_history(first)
    assert entries.count() == 2
    later = spark.createDataFrame([("a", "nothing"), ("d", key), ("e", "ghp_" + "x" * 30)], "path string, text string")
    more, found = scan_history(later, entries)
    assert [len(r["rules"]) for r in more.collect()] == [len(RULES)]
    assert {r["path"]: [s["kind"] for s in r["spans"]] for r in found.collect()} == {"a": [], "d": ["hex"], "e": ["vendor_key"]}
    changed = tuple(Rule(r.kind, r.pattern, 40, r.group, 2) if r.kind == "hex" else r for r in RULES)
    again, found = scan_history(later, entries.union(more), changed)
    assert {tuple(r["rules"]) for r in again.collect()} == {("hex@2",)}
    assert {r["path"]: len(r["spans"]) for r in found.collect()} == {"a": 0, "d": 0, "e": 1}


def test_findings_reuse_the_ledger_of_older_documents(spark, tmp_path, monkeypatch):
    # Made-up keys.
    rows = [(0, "deadbeef" * 4), (1, "nothing"), (8, "deadbeef" * 4), (9, "cafebabe" * 4), (None, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scanned = []

    def scan(*args):
        entries, found = scan_history(*args)
        scanned.append(entries.count())
        return entries, found
    monkeypatch.setattr(jobs, "scan_history", scan)
    found = jobs.secret_findings(spark, str(tmp_path)).collect()
    assert scanned == [2, 1]
    assert {r["doc_id"]: r["n_hex"] for r in found} == {0: 1, 1: 0, 8: 1, 9: 1, None: 0} and len(found) == 5


def test_personal_data(spark):
    rows = _texts()
    found = find_personal_data(documents(spark, rows)).collect()
    got = sorted(((r["doc_id"], [tuple(s) for s in r["spans"] if s["kind"] in PERSONAL]) for r in found), key=_key)
    assert got == sorted(((i, _expected(t, PERSONAL)) for i, t in rows), key=_key)


def test_votes_decide_on_unchecked_kinds(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(200):
        n = f"{rnd.randrange(10**7):07}"
        rows += [(i, f"call +1 (743) 55{n[0]}-{n[1:5]} now"), (i, f"mail jo{n}@example.com"),
                 (i, f"order 9{n}{n}7"), (i, f"version 1.2.{n[:3]}.999 is out")]
    rows += [(1001, "phone (743) 555-3824"), (1002, "order 143 555-3824"), (1003, "e-mail jo [at] example [dot] org"),
             (1004, "fax +1 (743) 555-3824")]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_personal_data(documents(spark, rows)).collect()}
    assert found[1001] == ["local_phone"] and found[1003] == ["written_email"]
    assert found[1002] == [] and found[1004] == ["phone"]
    assert find_personal_data(documents(spark, [])).count() == 0
