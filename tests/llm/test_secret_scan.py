"""The secret scan keeps keys of every form and removes ordinary values."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from geopulse.llm import secret_scan

# Invented keys: the digests of small numbers.
FORMS = {
    "assigned": 'old river token = "{k}" near trees',
    "bare assignment": "old river password={k} near trees",
    "known format": "old river AKIA{K} near trees",
    "header": "old river Authorization: Bearer {k} near trees",
    "json": 'old river {{"token": "{k}", "n": 1}} near trees',
    "url parameter": "old river https://example.org/a?api_key={k}&n=1 near trees",
    "url user": "old river https://me:{k}@example.org/a near trees",
    "running text": "old river {k} near trees",
}


# Ordinary values after a word that can also name a credential.
ORDINARY = ["sort key: price{n}", "Key: F#{d} minor", "token: 2024-01-{dd}", "monkey = {n}"]


def test_keys_of_every_form_are_kept_and_ordinary_values_removed(spark):
    forms, rows, keys = [*FORMS, "number", *ORDINARY], [], {}
    for i in range(1800):
        k = hashlib.md5(str(i).encode()).hexdigest()
        form = forms[i % len(forms)]
        keys[i] = f"AKIA{k[:16].upper()}" if form == "known format" else k
        if form in FORMS:
            text = FORMS[form].format(k=k, K=k[:16].upper())
        elif form == "number":
            text = f"old river {int(k, 16) % 10**16:016d} near trees"
        else:
            text = "old river " + form.format(n=i % 97, d=i % 10, dd=f"{i % 28 + 1:02d}") + " near trees"
        rows.append((i, text))
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    held_out = {i for i in keys if zlib.crc32(str(i).encode()) % 3 == 1}
    known = found.where(~F.col("doc_id").isin(*held_out)).withColumn("is_secret", secret_scan.is_secret())
    texts = dict(rows)
    kept = {(r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in secret_scan.find_secrets(found, secret_scan.train_forest(known)).collect()}
    for n, form in enumerate(forms):
        own = {(i, keys[i]) for i in held_out if i % len(forms) == n}
        assert own and (own <= kept if form in FORMS else not {i for i, _ in own} & {i for i, _ in kept}), form


def test_odd_texts_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "key=" + "漢" * 3000 + "x1 token=abc"), (3, "password: Tr0ub4dor&3")], "doc_id long, text string")
    found = {(r["start"], r["end"], r["candidate"][-5:]) for r in secret_scan.candidates(rows).collect()}
    assert found == {(4, 3006, "漢漢漢x1"), (3013, 3016, "abc"), (10, 21, "dor&3")}
    empty = secret_scan.candidates(rows.limit(0))
    assert secret_scan.find_secrets(empty, secret_scan.train_forest(empty.withColumn("is_secret", secret_scan.is_secret()))).collect() == []
