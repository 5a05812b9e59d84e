"""Archives, token shards, SentencePiece and vector searches: round trips and plain versions. All rows are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from geopulse.llm import archives, inner_products, neighbours, storage, token_store
from geopulse.llm.pieces import IDS_PER_UNIT, PieceMatcher, decode_pieces, encode_pieces, piece_matcher, unit_pattern
from geopulse.llm.token_ids import WordEncoder, tokenizer_file


def test_archives_give_back_every_page_and_store_copies_once(spark):
    html = [None, "", "<p>a\r\n\r\nb</p>", "<p>ü</p>", "<p>ü</p>", "<p>ü</p>", "x" * 200_000]
    rows = [(i, None if i == 2 else f"http://h.example/{i}\n x", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in archives.read_archives(spark, archives.write_archives(pages)).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {0: 1, 1: None, 2: None, 3: 5, 4: 5, 5: None, 6: None}
    for i, h in enumerate(html):
        kept = got[i]["refers_to"] if got[i]["refers_to"] is not None else i
        assert got[kept]["payload"] == (h or "").encode() and got[i]["payload_bytes"] == len((h or "").encode())
    # The three equal pages have 9 bytes.
    revisits = [archives.read_archives(spark, archives.write_archives(pages, min_bytes=n)).where("record_type = 'revisit'").count() for n in (9, 10)]
    assert revisits == [2, 0]
    assert archives.read_archives(spark, archives.write_archives(pages.where("false"))).count() == 0


def test_token_shards_give_back_all_ids_in_order(spark):
    texts = ["b c", None, "", "the same words and the same words " * 300, "!" * 50, "a !"]
    table = spark.createDataFrame([(10 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    shards = token_store.write_tokens(table, tokenizer_file("byte_bpe_50k.json"), 50257)
    got = token_store.read_tokens(shards).orderBy("doc_id").collect()
    encoder, start = WordEncoder(tokenizer_file("byte_bpe_50k.json")), 0
    for r, text in zip(got, texts[::-1], strict=True):
        assert (r["start"], bytes(r["ids"])) == (start, encoder.encode([text], 0)[0].tobytes())
        start += len(r["ids"]) // 4


def test_pair_grammar_reads_any_range():
    random = np.random.default_rng(0)
    ids = np.tile(random.integers(1, 30, 97), 60).astype(np.uint32)
    ids[[500, 501, 3000, len(ids) - 1]] = 0
    grammar = token_store.compress(ids, 30, 0)
    assert len(grammar.symbols) < len(ids) / 4 and (token_store.expand(grammar, grammar.symbols) == ids).all()
    ends = np.flatnonzero(grammar.symbols == 0) + 1
    totals = np.diff(np.flatnonzero(ids == 0) + 1, prepend=0)
    shard = token_store.Shard.from_bytes(token_store.Shard(np.arange(4), np.ones(4, bool), ends, totals, grammar).to_bytes())
    assert (shard.document(2, 100, 170) == ids[602:672]).all() and (shard.document(3) == ids[3001:]).all()


def test_pairs_that_share_a_bucket_get_rules_of_their_own():
    pairs = np.array([a << 32 | b for a in range(1, 900) for b in range(1, 900)], np.uint64)
    buckets = token_store._bucket(pairs)
    alike = pairs[buckets == np.bincount(buckets).argmax()][:2]
    ids = np.concatenate([np.tile([alike[i] >> np.uint64(32), alike[i] & np.uint64(0xFFFFFFFF), 950 + i], 40) for i in (0, 1)]).astype(np.uint32)
    grammar = token_store.compress(ids, 1000, 0, rounds=1)
    assert {tuple(map(int, (p >> np.uint64(32), p & np.uint64(0xFFFFFFFF)))) for p in alike} <= set(map(tuple, grammar.rules.tolist()))
    assert (token_store.expand(grammar, grammar.symbols) == ids).all()


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_units_end_before_marks_that_no_piece_joins_to_the_word():
    units = unit_pattern(["▁stone", ",", "▁,", "...", "e.g", "x"])
    assert units.findall("▁stone,▁stone...▁▁,e.g.▁") == ["▁stone", ",", "▁stone...", "▁▁,e.g", ".", "▁"]
    assert "".join(units.findall("▁a\n\nb.▁▁c▁")) == "▁a\n\nb.▁▁c▁"


def test_pieces_equal_the_library_and_decode_to_the_text(spark, model):
    texts = [None, "", "  a  b\n\tc ", " " * 40, "日本語テキスト、東京。", "ﬁ é é 😀", "<0x0A> <s>", "=====---->>>>", "a\0b", "internationalisation of 1234567.89", "a" * 3000, "\0" + "q\0é" * 40]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, counts = piece_matcher(model).encode(texts)
    assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t or "") for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = decode_pieces(encode_pieces(table, model), model).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_memory_for_units_is_bounded_also_when_they_are_long(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    matcher, largest = PieceMatcher(model, memo_units=60), 0
    for i in range(40):
        text = f"the stone {i} {'石の町' * 9}{i} {'qz' * 40}{i}"  # made up: units of many ids
        want = library.encode(text)
        ids, counts = matcher.encode([text])
        assert ids.tolist() == want
        assert counts.tolist() == [len(want)]
        largest = max(largest, len(want))
        assert len(matcher.ids_of) <= 60 * IDS_PER_UNIT + largest
    assert " stone" in matcher.codes
    assert len(matcher.codes) < 60


def test_decoding_keeps_null_lists_and_replaces_broken_bytes(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(1, None), (2, []), (3, library.encode("a  b")), (4, [library.piece_to_id("<0xE6>"), *library.encode("x")]), (5, [library.bos_id()])]
    got = decode_pieces(spark.createDataFrame(rows, "doc_id long, piece_ids array<int>").coalesce(1), model).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: None, 2: "", 3: "a  b", 4: "\ufffd x", 5: ""}


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    rows = random.standard_normal((1500, 16)) * random.uniform(0.1, 2, (1500, 1))
    rows[200:260] = rows[200]  # ties
    table = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(2000, None), (2100, []), (2200, [None] * 16), (2300, [float("nan")] * 16), (None, rows[0].tolist()), (2400, [1.0] * 3), (7, rows[7].tolist())]
    return spark.createDataFrame([*table, *odd], "vec_id long, embedding array<double>"), rows


def test_highest_products_equal_a_full_search(vectors):
    table, rows = vectors
    got = inner_products.top_products(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    whole = np.floor(rows * 1024).astype(int)
    want = []
    for q in range(0, 1500, 100):
        score = whole @ whole[q]
        order = [i for i in np.lexsort([np.arange(1500), -score]) if i != q][:10]
        want += [(q, r + 1, i, score[i]) for r, i in enumerate(order)]
    assert [tuple(r) for r in got] == want


def test_products_beyond_double_precision_stay_exact():
    big = np.array([[2.0**30 + 1, 1], [2.0**30, 3], [5, 5]])
    ids = np.arange(3)
    _, found, score = inner_products.highest_products(ids[:1], big[:1], ids, big, 2)
    assert dict(zip(found.tolist(), score.tolist(), strict=True)) == {1: (2**30 + 1) * 2**30 + 3, 2: 5 * (2**30 + 1) + 5}


def test_neighbours_have_true_distances_and_high_recall(vectors):
    table, rows = vectors
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for r in got:
        assert r["score"] == pytest.approx(np.linalg.norm(rows[r["vec_id"]] - rows[r["query_id"]]), rel=1e-12)
        distance = np.linalg.norm(rows - rows[r["query_id"]], axis=1)
        hits += (distance < r["score"] - 1e-12).sum() - 1 < 10
    assert len(got) == 150 and hits >= 135
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_queries_of_another_length_take_no_part(vectors):
    table, rows = vectors
    short = table.where("vec_id = 2400").unionByName(table.where("vec_id in (100, 2000)"))
    for search in (inner_products.top_products, neighbours.nearest_neighbours):
        assert {r["query_id"] for r in search(table, short).collect()} == {100}
        assert search(table.limit(0), table.limit(0)).collect() == []


def test_spark_addresses_of_s3_are_understood():
    path = "bucket/folder/file"
    assert storage.file_system("s3a://" + path + "?region=eu-west-1")[1] == storage.file_system("s3://" + path + "?region=eu-west-1")[1] == path


def test_encoder_forgets_words_without_changing_ids():
    definition = tokenizer_file("byte_bpe_50k.json")
    texts = [f"the same word{i} and {i}th word " * 2 for i in range(40)] + [None, " the"]
    small, large = WordEncoder(definition, memo_words=12), WordEncoder(definition)
    for at in range(0, len(texts), 3):
        assert all((a == b).all() for a, b in zip(small.encode(texts[at : at + 3], 0), large.encode(texts[at : at + 3], 0), strict=True))
    assert len(small.codes) < len(large.codes)
