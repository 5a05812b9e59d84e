"""Removal of repeated passages against a search for every window in a dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest

from geopulse.llm import repeats


def _expected(rows, window):
    first = {}
    texts = [(i if i is not None else -1, (t or "").encode()) for i, t in rows]
    for i, t in sorted(texts):
        for at in range(len(t) - window + 1):
            first.setdefault(t[at : at + window], i)
    out = []
    for i, t in texts:
        gone = {b for at in range(len(t) - window + 1) if first[t[at : at + window]] < i for b in range(at, at + window)}
        runs = sum(b - 1 not in gone for b in gone)
        out.append((i if i >= 0 else None, len(t), len(gone), runs, hashlib.sha256(bytes(b for at, b in enumerate(t) if at not in gone)).hexdigest()))
    return sorted(out, key=str)


def _rows():
    """Made-up words with shared passages, runs of one letter, characters of several bytes, and odd rows."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé漢", k=pick.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(pick.choices(words, k=25)) for _ in range(8)]
    rows = [(i * 7, " ".join(pick.choice(passages)[pick.randint(0, 40) :] if pick.random() < 0.04 else pick.choice(words) for _ in range(pick.randint(0, 120)))) for i in range(80)]
    rows += [(1000, None), (1001, ""), (1002, "a" * 400), (1003, "b" + "a" * 90), (1004, "ab" * 200), (1005, "ba" * 60), (1006, "x" * 49)]
    return rows + [(2000, rows[3][1]), (2000, rows[3][1]), (2001, passages[0]), (2001, passages[1] + passages[0]), (None, passages[2] * 2), (None, "short")]


@pytest.mark.parametrize("held", [repeats.HELD_BYTES, 500])
def test_every_repeated_byte_goes_however_little_a_task_holds(spark, held, monkeypatch):
    rows = _rows()
    monkeypatch.setattr(repeats.without_repeats, "__defaults__", (50, held))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted((tuple(r) for r in repeats.repeat_digest(table).collect()), key=str) == _expected(rows, 50)


def test_spans_and_kept_bytes(spark):
    shared = "the same sentence stands in both of these two texts, word for word."
    table = spark.createDataFrame([(1, f"One: {shared}", "x"), (2, f"Two: {shared} End", "y")], "doc_id long, text string, kept string")
    second = repeats.without_repeats(table).where("doc_id = 2").first()
    assert bytes(second["kept"]) == b"Two End" and [tuple(s) for s in second["removed"]] == [(3, 5 + len(shared))]


def test_empty_table(spark):
    assert repeats.repeat_digest(spark.createDataFrame([], "doc_id long, text string")).collect() == []
