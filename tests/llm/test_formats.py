"""Fill-in-the-middle texts and token codes against plain versions and exact round trips."""

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetspark.llm import token_codes
from fleetspark.llm.fill_in_middle import fill_in_middle, restore_texts, rotate
from fleetspark.llm.jobs import fill_in_middle_texts, token_files
from fleetspark.llm.token_codes import TokenCodes, pack, read_token_codes, write_token_codes
from tests.llm.rows import documents, prose


def _texts(rnd):
    letters = "ab é漢😀<>PSM \n'́"
    texts = [None, "", "a", "<", "a <P> b", "x<S>", "<M>", "Don't <|endoftext|> stop", "É\x1cb c\x85d", " ".join(prose(rnd, 90_000))]
    return texts + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(40))) for _ in range(150)]


def _plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_fill_in_middle(spark):
    rows = list(enumerate(_texts(random.Random(1)))) + [(3, "again"), (3, "again")]
    found = restore_texts(fill_in_middle(documents(spark, rows))).collect()
    want = sorted((i, t or "", *_plain_version(i, t)) for i, t in rows)
    assert sorted((r["doc_id"], r["text"], r["n_chars"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"])
                  for r in found) == want
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert len(restore_texts(fill_in_middle(documents(spark, [(None, "no id")]))).where("text = 'no id'").collect()) == 1
    assert fill_in_middle(documents(spark, [])).count() == 0
    assert fill_in_middle(documents(spark, rows), plain_percent=100).where("form <> 'plain'").count() == 0


def test_rotate_in_steps():
    data = bytes(random.Random(2).randbytes(400_001))
    buffer = bytearray(data)
    rotate(buffer, 5, 150_000, 399_999)
    assert buffer == data[:5] + data[150_000:399_999] + data[5:150_000] + data[399_999:]


@pytest.mark.parametrize("top", [1 << 8, 1 << 16, 1 << 32])
def test_codes_at_any_place(top):
    rng = np.random.default_rng(3)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = (rng.random(n) ** 6 * top).astype(np.uint32)
        codes = TokenCodes(pack(ids))
        assert len(codes) == n
        places = rng.integers(0, max(n, 1), 300 if n else 0)
        assert (codes.at(places) == ids[places]).all()
        for _ in range(50):
            a, b = sorted(rng.integers(0, n + 1, 2).tolist())
            assert (codes.run(a, b) == ids[a:b]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files(spark, tmp_path, monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    rows = [(i * 7 % 1000, t) for i, t in enumerate(_texts(random.Random(4)))] + [(5000, "again"), (5000, "again")]
    write_token_codes(documents(spark, rows).repartition(7), path, 2, str(tmp_path / "codes"))
    found = read_token_codes(spark, str(tmp_path / "codes")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        start += len(ids)
    write_token_codes(documents(spark, []), path, 2, str(tmp_path / "none"))
    assert read_token_codes(spark, str(tmp_path / "none")).count() == 0


def test_small_blocks(monkeypatch):
    """Blocks follow each other without a gap, whatever their size."""
    import pyarrow as pa

    monkeypatch.setattr(token_codes, "BLOCK_TOKENS", 10)
    blocks = [token_codes._block(0, 0, [1, None], [b"\1\0\0\0" * 3, b"\2\1\0\0"]), token_codes._block(0, 4, [5], [b"\3\0\0\0"])]
    read = pa.Table.from_batches(token_codes._documents(iter(blocks))).to_pylist()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in read] == [(1, 0, 3), (None, 3, 1), (5, 4, 1)]


def test_format_jobs(spark, tmp_path):
    rows = list(enumerate(_texts(random.Random(5))))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {i: (*_plain_version(i, t)[:4], sha(_plain_version(i, t)[4]), sha(t or "")) for i, t in rows}
    assert {r[0]: tuple(r[1:]) for r in fill_in_middle_texts(spark, str(tmp_path)).collect()} == want
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, {}
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files(spark, str(tmp_path)).collect()} == want
