"""Near-duplicate documents from MinHash bands, odd sketches and exact set comparison.

1. **Signatures.** A document's set is its distinct shingles, runs of five words by default. One
   pass takes ``SAMPLES`` MinHash samples of it, joins them into ``BANDS`` band keys, and folds them
   into an odd sketch: a bitmap in which each sample flips one bit. Two sketches differ in few bits when
   the sets are alike, and the number of differing bits estimates high similarities well.
2. **Classes.** Documents with the same set form a class; only its smallest id goes on.
3. **Candidates.** Classes that share a band key may be similar. Each is linked to the smallest
   of its bucket, never to all others, and the connected groups of these links hold every
   candidate pair.
4. **Verification.** Within a group, pairs whose sketches are far apart are ruled out; the others
   are decided by the sizes of the full sets' intersections. A large group is split into blocks,
   and each task compares two blocks. Tasks return links that span what they found, not pairs.
5. The connected components of these links are the near-duplicate groups.

With 32 bands of 5 samples a pair of similarity 0.8 shares no band once in 300,000 times.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.words import Words, as_long, find_words, mix, text_slices, whitespace_words
from fleetspark.operators.components import connected_components
from fleetspark.session import checkpoint

BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
# Similar enough if 100 * intersection >= PERCENT * union.
PERCENT = 80
# Sketches estimate a similarity of 0.8 within 0.04 (one standard deviation) or better.
RULED_OUT = 0.55
# Upper bounds of one block of a candidate group.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 400_000

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def near_copies(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` per document.

    Words are runs of anything but blanks, tabs and line breaks, with A-Z lower-cased, and
    ``shingle`` of them make a shingle. A text of fewer words is one shingle; a null or
    blank text has none and is linked with nothing. A row without an id is its own component, with a null ``component_id``, and is kept.
    Rows that share an id get one component. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signs = checkpoint(texts.mapInArrow(
        partial(_sign, shingle=shingle),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"))
    known = signs.where("doc_id is not null and n_shingles > 0")
    classes = checkpoint(known.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")))

    firsts = known.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keys = firsts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    buckets = buckets.where("least < most").drop("most")
    groups = checkpoint(connected_components(
        keys.join(buckets, ["band", "key"]).select(F.col("doc_id").alias("a"), F.col("least").alias("b"))))

    links = _verified(texts, firsts, groups, shingle)
    components = connected_components(links).toDF("first_id", "component_id")
    grouped = (classes.join(components, "first_id", "left")
               .select("set_a", "set_b", F.coalesce("component_id", "first_id").alias("component_id")))
    # Only rows of classes with another member or a link differ from their own id.
    out = (signs.select("doc_id", "n_shingles", "set_a", "set_b")
           .join(grouped, ["set_a", "set_b"], "left")
           .select("doc_id", "n_shingles",
                   F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("found")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _verified(texts: DataFrame, firsts: DataFrame, groups: DataFrame, shingle: int) -> DataFrame:
    """Links that span the groups' truly similar pairs."""
    members = groups.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (members.join(sizes, "component").withColumn("block", block)
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .where("blocks = 1 or other <> block")
               .select(F.col("node").alias("doc_id"), "component", "sketch",
                       F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    return (texts.join(members, "doc_id").groupBy("component", "x", "y")
            .applyInArrow(lambda table: _compare(table, shingle), "a long, b long"))


def _shingles(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and where each text's begin."""
    words = find_words(column, whitespace_words(lower=True))
    lengths = np.diff(words.first)
    hashes, ok = words.windows(shingle)
    for n in range(1, shingle):
        short = np.flatnonzero(lengths == n)
        if len(short):
            at = words.first[short]
            picked = np.concatenate([words.hashes[a:a + n] for a in at])
            whole = Words(picked, np.arange(len(short) + 1) * n).windows(n)[0][::n]
            hashes[at], ok[at] = mix(whole ^ np.uint64(n)), True
    text = np.repeat(np.arange(len(lengths)), lengths)[ok]
    hashes = hashes[ok]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(lengths) + 1))


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples, one row per sample; each sample orders the shingles by another product."""
    out = np.full((SAMPLES, len(starts)), np.iinfo(np.uint64).max, dtype=np.uint64)
    step = 1 << 15  # shingles at a time, so that products stay in the processor's cache
    for a in range(0, len(hashes), step):
        part = hashes[a:a + step]
        low = max(0, int(np.searchsorted(starts, a, side="right")) - 1)
        high = int(np.searchsorted(starts, a + len(part)))
        at = np.maximum(starts[low:high] - a, 0)
        product = np.empty_like(part)
        for i, factor in enumerate(_FACTORS):
            np.multiply(part, factor, out=product)
            np.minimum(out[i, low:high], np.minimum.reduceat(product, at), out=out[i, low:high])
    return out


def _sign(batches, shingle: int):
    for batch in text_slices(batches):
        hashes, first = _shingles(batch["text"], shingle)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        n, starts = batch.num_rows, first[:-1][full]
        sets = np.zeros((2, n), dtype=np.uint64)
        bands = np.zeros((len(full), BANDS), dtype=np.uint64)
        sketch = np.zeros((n, SKETCH_BITS // 64), dtype=np.uint64)
        if len(full):
            for i in range(2):
                sets[i, full] = np.add.reduceat(mix(hashes + np.uint64(i)), starts)
            samples = _minima(hashes, starts)
            for i, sample in enumerate(samples):
                band = i // ROWS
                bands[:, band] = mix(bands[:, band] + sample)
                bit = mix(sample ^ _FACTORS[i]) % np.uint64(SKETCH_BITS)
                sketch[full, (bit >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (bit & np.uint64(63))
        offsets = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(np.where(sizes > 0, BANDS, 0), out=offsets[1:])
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(sizes.astype(np.int64)),
            "set_a": as_long(sets[0]), "set_b": as_long(sets[1]),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), as_long(bands.ravel())),
            "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
        })


def _estimates(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarities that the numbers of differing sketch bits stand for."""
    differ = np.bitwise_count(sketch ^ others).sum(axis=1)
    share = np.minimum(2 * differ / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log1p(-share) / (4 * SAMPLES)


def _common(codes: np.ndarray, first: np.ndarray, one: int, others: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of set ``one`` with each of ``others``. ``marks`` has a false
    entry per shingle code, and is left that way."""
    own = codes[first[one]:first[one + 1]]
    sizes = first[others + 1] - first[others]
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(first[others] - starts, sizes)
    marks[own] = True
    both = np.add.reduceat(marks[codes[at]], starts, dtype=np.int64)
    marks[own] = False
    return both


def _compare(table: pa.Table, shingle: int) -> pa.Table:
    """Links that span the similar pairs among one or two blocks of a candidate group."""
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    hashes, first = _shingles(table["text"], shingle)
    sizes, n = np.diff(first), len(ids)
    values, codes = np.unique(hashes, return_inverse=True)
    marks = np.zeros(len(values), dtype=bool)
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(n, -1)
    group = np.arange(n)
    links = []
    for i in range(n - 1):
        # Full sets are compared only where sizes and sketches are close and no link leads there yet.
        fits = 100 * np.minimum(sizes[i], sizes[i + 1:]) >= PERCENT * np.maximum(sizes[i], sizes[i + 1:])
        others = i + 1 + np.flatnonzero(fits & (sizes[i + 1:] > 0) & (group[i + 1:] != group[i]))
        others = others[_estimates(sketches[i], sketches[others]) >= RULED_OUT]
        if not len(others):
            continue
        both = _common(codes, first, i, others, marks)
        near = others[100 * both >= PERCENT * (sizes[i] + sizes[others] - both)]
        for j in near:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
