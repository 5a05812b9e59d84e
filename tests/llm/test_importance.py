"""Importance resampling against plain counting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from geopulse.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(rows, target, percent, min_words, max_words, buckets):
    def features(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]

    found = {i: features(t) for i, t in rows}
    s, t = Counter(b for _, own in found.values() for b in own), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = {}
    for i, (_, own) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in out if found[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long[: len(long) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw_equals_plain_counting(spark, max_words):
    pick = random.Random(2)
    words = ["River", "Éclair", "éclair", "tree-top", "7", "don't", "漢字", "a\x7fb", "_", "NOTE", "note"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 40)))) for i in range(150)] + [(900, None), (901, ""), (902, "--- \n")]
    target = ["river note note", None, "tree top river"]
    table = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, max_words, 97)
    assert {r["doc_id"]: list(r)[1:] for r in found.collect()} == _expected(rows, target, 30, 10, max_words, 97)


def test_repeated_ids_and_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b")], "doc_id long, text string")
    assert importance.resample(none, none).collect() == []
    assert sorted(r["rank"] for r in importance.resample(twice, none, 100, 1).collect() if r["doc_id"] == 1) in ([1, 2], [2, 3], [1, 3])
