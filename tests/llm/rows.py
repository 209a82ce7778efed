"""Rows that the corpus tests build: random texts, and columns whose names operators use themselves."""

import random
import re

CLASHING = ["key", "digest", "blob", "score", "found", "keys", "known", "path", "hits", "label", "word"]
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    extra = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], f"doc_id long, text string, {extra}")


def prose(rnd: random.Random, n: int, vocabulary: int = 2000) -> list[str]:
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]
