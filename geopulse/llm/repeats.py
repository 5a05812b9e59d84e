"""Passages that already stand in an earlier document, found by sorting suffixes only as deep as a passage is long."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import map_batches, row_groups, spans_of, stored
from geopulse.plans.pipeline import shared_folder
from geopulse.session import ship_package

GRAM = 12  # bytes that are hashed together to deal out windows
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
#: Text per bucket and per reading step, and window starts that are hashed or sorted at a time.
BUCKET_BYTES, BATCH_BYTES, HASHED, SORTED = 8_000_000, 4_000_000, 1 << 17, 1 << 16
GATHERED = 1 << 19  # bytes copied at a time
#: Text that a task holds for one bucket; a bucket with more, all different, is dealt out again by a further hash.
HELD_BYTES, MAX_DEALS = 100_000_000, 8
#: Stands for a missing doc_id, which comes before all others.
NO_ID = -(2**63)

#: Rows on the way between tasks: stretches of text side by side, or (without bytes) spans found in a part of the documents.
#: doc and place hold differences, bytes are compressed.
PACKED = "bucket long, doc binary, place binary, size binary, key binary, mark binary, bytes binary"
NUMBERS = {"doc": np.int64, "place": np.int64, "size": np.int32, "key": np.uint32, "mark": np.uint32}
ZSTD = pa.Codec("zstd", 3)


def _gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of some stretches side by side, copied in blocks, as their positions take eight times the room."""
    ends, out = np.cumsum(size), np.empty(int(size.sum()), np.uint8)
    at = 0
    while at < len(size):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + GATHERED, "right")))
        out[done : ends[to - 1]] = data[spans_of(start[at:to], size[at:to])]
        at = to
    return out


@dataclass(frozen=True)
class Stretches:
    """Stretches of text: document, place in it, size, the key of all its windows, a hash of the bytes, and where they start in data."""

    doc: np.ndarray
    place: np.ndarray
    size: np.ndarray
    key: np.ndarray
    mark: np.ndarray
    start: np.ndarray
    data: np.ndarray

    def take(self, rows: np.ndarray) -> Stretches:
        """Some of the stretches, with only their own bytes, in the given order."""
        size = self.size[rows]
        data = _gathered(self.data, self.start[rows], size)
        return Stretches(self.doc[rows], self.place[rows], size, self.key[rows], self.mark[rows], np.cumsum(size) - size, data)

    def spans(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([self.doc[rows], self.place[rows], self.place[rows] + self.size[rows]], axis=1)


def _joined(parts: list[Stretches]) -> Stretches:
    base = np.cumsum([0, *(len(p.data) for p in parts)])
    start = np.concatenate([p.start + b for p, b in zip(parts, base, strict=False)])
    return Stretches(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("doc", "place", "size", "key", "mark")), start, np.concatenate([p.data for p in parts]))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, which make sums of hashed grams independent of their place."""
    inverse = np.uint64(pow(int(MIX[2]), -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(n - 1, x)]).cumprod(dtype=np.uint64) for x in (MIX[2], inverse))


def stretches(data: np.ndarray, ends: np.ndarray, docs: np.ndarray, places: np.ndarray, keys: np.ndarray, window: int, deal: int = 0) -> Stretches:
    """Cuts texts into stretches of windows that share their smallest gram hash.

    data holds the texts one after the other, up to ends; docs, places and keys belong
    to the texts. Equal windows get equal keys wherever they stand, so they meet in
    one bucket. deal picks the hash.
    """
    found, reach = [(np.zeros(0, np.int64),) * 4], window - GRAM + 1
    for at in range(0, len(data) - window + 1, HASHED):
        part = data[at : at + HASHED + window - 1]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).astype(np.uint64)
        grams = words[: len(part) - GRAM + 1] * (MIX[0] + np.uint64(2 * deal)) ^ words[GRAM - 8 :] * MIX[1]
        grams ^= grams >> np.uint64(29)
        low, wide = (grams * MIX[2] >> np.uint64(32)).astype(np.uint32), 1
        while wide < reach:
            step = min(wide, reach - wide)
            low, wide = np.minimum(low[:-step], low[step:]), wide + step
        # Windows that would run over the end of their text start just before that end.
        whole = np.ones(len(low), bool)
        near = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(low) + window)] - at
        cut = (near[:, None] - np.arange(1, window)).ravel()
        whole[cut[(cut >= 0) & (cut < len(low))]] = False
        differ = np.concatenate([[True], low[1:] != low[:-1], [True]])
        opens = np.flatnonzero(whole & (differ[:-1] | ~np.concatenate([[False], whole[:-1]])))
        closes = np.flatnonzero(whole & (differ[1:] | ~np.concatenate([whole[1:], [False]])))
        power, inverse = _powers(HASHED + 2 * window)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * power[: len(grams)])])
        mark = (sums[closes + reach] - sums[opens]) * inverse[opens]
        found.append((opens + at, closes - opens + window, low[opens], mark >> np.uint64(32)))
    start, size, low, mark = (np.concatenate(x) for x in zip(*found, strict=True))
    text = np.searchsorted(ends, start, "right")
    key = (low.astype(np.uint64) + keys[text] * MIX[1] + np.uint64(1)) * MIX[2] >> np.uint64(32)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return Stretches(docs[text], places[text] + start - begins[text], size, key, mark.astype(np.uint32), start, data)


def fold(own: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Rows to keep, and rows whose whole text also stands in a smaller document that is kept."""
    order = np.argsort(own.mark, kind="stable")
    first = np.flatnonzero(np.diff(own.mark[order], prepend=~own.mark[order[:1]]))
    count = np.diff(first, append=len(order))
    rows = order[spans_of(first[count > 1], count[count > 1])]
    count = count[count > 1]
    if not len(rows):
        return np.arange(len(own.doc)), rows
    low = np.repeat(np.minimum.reduceat(own.doc[rows], np.cumsum(count) - count), count)
    smallest = np.flatnonzero(own.doc[rows] == low)
    group = np.repeat(np.arange(len(count)), count)
    first = rows[smallest[np.searchsorted(group[smallest], group)]]
    lost = (own.doc[rows] > low) & (own.size[rows] == own.size[first])
    rows, first = rows[lost], first[lost]
    if len(rows):
        # Equal hashes are not taken on trust.
        size = own.size[rows]
        equal = _gathered(own.data, own.start[rows], size) == _gathered(own.data, own.start[first], size)
        rows = rows[np.logical_and.reduceat(equal, np.cumsum(size) - size)]
    keep = np.ones(len(own.doc), bool)
    keep[rows] = False
    return np.flatnonzero(keep), rows


def repeated(data: np.ndarray, start: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Which windows of data, given by start and document, also stand in a document with a smaller number.

    A most-significant-digit radix sort: each pass orders the windows of every open
    group by their next few bytes, and groups of one document are closed. The groups
    left after window bytes are the repeated windows.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    rows, sizes, depth = np.arange(len(start)), np.array([len(start)]), 0
    while depth < window and len(rows):
        group = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        row_bits = len(rows).bit_length()
        step = min((64 - row_bits - len(sizes).bit_length()) // 8, window - depth, 7)
        digit = words[start[rows] + depth].astype(np.uint64) >> np.uint64(64 - 8 * step)
        order = (group << np.uint64(8 * step) | digit) << np.uint64(row_bits) | np.arange(len(rows), dtype=np.uint64)
        order.sort()
        rows = rows[(order & np.uint64((1 << row_bits) - 1)).astype(np.int64)]
        order >>= np.uint64(row_bits)
        first = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1]]))
        sizes = np.diff(first, append=len(rows))
        rows, sizes = rows[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        if len(rows):
            own, first = doc[rows], np.cumsum(sizes) - sizes
            low = np.minimum.reduceat(own, first)
            shared = low < np.maximum.reduceat(own, first)
            rows, sizes, low = rows[np.repeat(shared, sizes)], sizes[shared], low[shared]
        depth += step
    out = np.zeros(len(start), bool)
    if len(rows):
        out[rows] = doc[rows] > np.repeat(low, sizes)
    return out


def repeated_spans(own: Stretches, window: int) -> np.ndarray:
    """Spans (document, start, end) of the stretches that also stand in a smaller document."""
    order = np.argsort(own.key, kind="stable")
    count = np.diff(np.flatnonzero(np.diff(own.key[order], prepend=~own.key[order[:1]])), append=len(order))
    # Windows whose key has a single document can't be repeated.
    first = np.cumsum(count) - count
    shared = np.minimum.reduceat(own.doc[order], first) < np.maximum.reduceat(own.doc[order], first)
    order, edges = order[np.repeat(shared, count)], np.cumsum(count[shared])
    total = np.cumsum(own.size[order] - window + 1)
    found, at = [np.zeros((0, 3), np.int64)], 0
    while at < len(order):
        # Equal keys stay together, in blocks that fit into the processor's cache.
        fits = np.searchsorted(total[edges - 1], (total[at - 1] if at else 0) + SORTED, "right")
        to = int(edges[max(fits - 1, np.searchsorted(edges, at, "right"))])
        part = own.take(order[at:to])
        windows = part.size - window + 1
        hit = repeated(part.data, spans_of(part.start, windows), np.repeat(part.doc, windows), window)
        # Runs of hits within a stretch.
        closed = np.zeros(len(hit) + 1, bool)
        closed[np.cumsum(windows)] = closed[0] = True
        before, after = np.concatenate([[False], hit[:-1]]), np.concatenate([hit[1:], [False]])
        opens, closes = np.flatnonzero(hit & (~before | closed[:-1])), np.flatnonzero(hit & (~after | closed[1:]))
        row = np.searchsorted(np.cumsum(windows), opens, "right")
        shift = part.place[row] - (np.cumsum(windows) - windows)[row]
        found.append(np.stack([part.doc[row], opens + shift, closes + shift + window], axis=1))
        at = to
    return np.concatenate(found)


def _packed(numbers: np.ndarray, columns: dict[str, np.ndarray], own: Stretches | None = None) -> Iterator[pa.RecordBatch]:
    """One row per number of those that are sorted, with its values of each column side by side."""
    if not len(numbers):
        return
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    cuts = np.append(first, len(numbers))
    out = {"bucket": pa.array(numbers[first].astype(np.int64))}
    for name in ("doc", "place", "size", "key", "mark"):
        if name not in columns:
            out[name] = pa.nulls(len(first), pa.binary())
            continue
        values = columns[name]
        if name in ("doc", "place"):
            values = np.diff(values, prepend=0)
            values[first] = columns[name][first]
        buffers = [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
        out[name] = pa.Array.from_buffers(pa.binary(), len(first), buffers)
    if own:
        ends = np.append(own.start, len(own.data))[cuts].tolist()
        out["bytes"] = pa.array([ZSTD.compress(own.data[a:b], asbytes=True) for a, b in itertools.pairwise(ends)], pa.binary())
    else:
        out["bytes"] = pa.nulls(len(first), pa.binary())
    yield pa.RecordBatch.from_pydict(out)


def _found(spans: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Spans packed by part of the documents, under numbers below zero."""
    number = -1 - spans[:, 0] % parts
    order = np.argsort(number, kind="stable")
    doc, start, end = spans[order].T
    yield from _packed(number[order], {"doc": doc, "place": start, "size": (end - start).astype(np.int32)})


def _sent(own: Stretches, rows: np.ndarray, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches packed by bucket."""
    order = np.argsort(bucket[rows], kind="stable")
    part = own.take(rows[order])
    columns = {"doc": part.doc, "place": part.place, "size": part.size.astype(np.int32), "key": part.key.astype(np.uint32), "mark": part.mark}
    yield from _packed(bucket[rows][order], columns, part)


def _read(batch: pa.RecordBatch, row: int) -> Stretches:
    doc, place, size, key, mark = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in NUMBERS.items())
    size = size.astype(np.int64)
    data = np.frombuffer(ZSTD.decompress(batch.column("bytes")[row].as_buffer(), int(size.sum())), np.uint8)
    return Stretches(np.cumsum(doc), np.cumsum(place), size, key.astype(np.uint64), mark, np.cumsum(size) - size, data)


def _dealt(own: Stretches, parts: int) -> Iterator[pa.RecordBatch]:
    """Stretches for their buckets. Equal ones meet here first, so a common passage is sent once."""
    if len(own.doc):
        keep, lost = fold(own)
        yield from _found(own.spans(lost), parts)
        yield from _sent(own, keep, own.key * np.uint64(parts) >> np.uint64(32))


def _resolved(batches: Iterator[pa.RecordBatch], window: int, parts: int, held: float) -> Iterator[pa.RecordBatch]:
    """Spans found in each bucket, of rows that arrive sorted by bucket. A bucket with too much text is handed on."""
    rows = ((batch, i, bucket) for batch in batches for i, bucket in enumerate(batch.column("bucket").to_pylist()))
    for bucket, group in itertools.groupby(rows, lambda r: r[2]):
        if bucket < 0:
            yield from (batch.slice(i, 1) for batch, i, _ in group)
            continue
        parts_held, size, full = [], 0, False
        for batch, i, _ in itertools.chain(group, [(None, 0, 0)]):
            if full and batch is not None:
                yield batch.slice(i, 1)
                continue
            if batch is not None:
                parts_held.append(_read(batch, i))
                size += len(parts_held[-1].data)
            if parts_held and (batch is None or size > held):
                own = _joined(parts_held)
                keep, lost = fold(own)
                yield from _found(own.spans(lost), parts)
                own = own.take(keep)
                parts_held, size = [own], len(own.data)
                if size > held / 2 and batch is not None:
                    yield from _sent(own, np.arange(len(own.doc)), np.full(len(own.doc), bucket))
                    parts_held, full = [], True
        if parts_held:
            yield from _found(repeated_spans(parts_held[0], window), parts)


def _prime(at_least: int) -> int:
    """The next prime number, so that ids at regular steps spread over all parts."""
    while any(at_least % i == 0 for i in range(2, math.isqrt(at_least) + 1)):
        at_least += 1
    return at_least


def _kept(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Documents of one part without their spans."""
    texts = texts.combine_chunks()
    docs, tags = texts.column("doc").to_numpy(), texts.column("tag").to_numpy()
    column = pc.cast(texts.column("text"), pa.binary()).combine_chunks()
    sizes = pc.binary_length(column).to_numpy().astype(np.int64)
    found = []
    for name in ("doc", "place", "size"):
        lists = [np.frombuffer(x, NUMBERS[name]) for x in spans.column(name).to_pylist()]
        found.append(np.concatenate([np.zeros(0, np.int64), *(x if name == "size" else np.cumsum(x) for x in lists)]))
    # A row is known by its document and the tag of its text; rows that agree in both are copies.
    codes = np.unique(docs)
    own = np.searchsorted(codes, docs) << 32 | tags
    rows, copy = np.unique(own, return_index=True)[1], np.unique(own, return_inverse=True)[1]
    base = np.cumsum(sizes[rows] + 1) - sizes[rows] - 1
    at = np.searchsorted(own[rows], np.searchsorted(codes, found[0]) << 32 | found[1] >> 32)
    begin = base[at] + (found[1] & 0xFFFFFFFF)
    total = int(sizes[rows].sum()) + len(rows)
    depth = np.bincount(begin, minlength=total + 1) - np.bincount(begin + found[2], minlength=total + 1)
    gone = np.cumsum(depth) > 0
    edge = np.diff(gone, prepend=False)
    opens, closes = np.flatnonzero(edge & gone), np.flatnonzero(edge & ~gone)
    first = np.searchsorted(opens, np.append(base, total))
    out = {"doc": [], "n_bytes": [], "removed": [], "kept": []}
    for row, u in enumerate(copy):
        text, a, b = np.frombuffer(column[row].as_buffer(), np.uint8), first[u], first[u + 1]
        out["doc"].append(int(docs[row]))
        out["n_bytes"].append(len(text))
        out["removed"].append([{"start": int(s), "end": int(e)} for s, e in zip(opens[a:b] - base[u], closes[a:b] - base[u], strict=True)])
        out["kept"].append(text[~gone[base[u] : base[u] + len(text)]].tobytes())
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.table(out, pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())]))


def without_repeats(documents: DataFrame, window: int = 50, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Removes every byte covered by window bytes that also start in a document with a smaller doc_id.

    Returns doc_id, n_bytes, removed (spans of bytes, end exclusive, as far as they
    go) and kept (the bytes left, which may cut a character). Texts are whole and
    count as UTF-8; a null text is empty, and a text shorter than window stays. A
    missing doc_id comes before all others. Rows that share a doc_id don't count
    against each other. doc_id must be a whole number; other columns are not read.

    Windows are dealt to buckets by the smallest hash of their grams and sorted there;
    a task holds at most about held_bytes of different text, and buckets with more
    are dealt out again.
    """
    spark = documents.sparkSession
    ship_package(spark, shared_folder(spark))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), text.alias("text"))
    # Only texts that share their doc_id need a tag to tell them apart; any other tag would travel with every stretch.
    twice = stored(rows.groupBy("doc").count().where("count > 1").select("doc", F.lit(True).alias("twice")), "repeated-ids")
    tag = F.when(F.col("twice"), F.crc32(F.col("text").cast("binary")).bitwiseAND(F.lit(0x7FFFFFFF))).otherwise(F.lit(0))
    rows = rows.join(twice, "doc", "left").select("doc", "text", tag.cast("long").alias("tag"))
    parts = _prime(math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUCKET_BYTES) + 1)

    def deal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_groups(batch.column("text"), BATCH_BYTES):
                part = batch.slice(first, last - first)
                column = part.column("text").to_pylist()
                texts = [t.encode("utf-8", "surrogatepass") for t in column]
                data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([*map(len, texts)])
                place = part.column("tag").to_numpy() << 32
                yield from _dealt(stretches(data, ends, part.column("doc").to_numpy(), place, np.zeros(len(ends), np.uint64), window), parts)

    def deal_again(deal: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    own = _read(batch, i)
                    yield from _dealt(stretches(own.data, np.cumsum(own.size), own.doc, own.place, own.key, window, deal), parts)

        return run

    sent, found = map_batches(rows, deal_texts, PACKED), None
    for deal in range(1, MAX_DEALS + 1):
        limit = held_bytes if deal < MAX_DEALS else math.inf
        ordered = sent.repartition("bucket").sortWithinPartitions("bucket")
        done = stored(map_batches(ordered, lambda b, limit=limit: _resolved(b, window, parts, limit), PACKED), "repeated-passages")
        spans = done.where("bucket < 0")
        found = spans if found is None else found.unionByName(spans)
        left = done.where("bucket >= 0")
        if left.isEmpty():
            break
        sent = map_batches(left, deal_again(deal), PACKED)
    left = rows.withColumn("bucket", -1 - F.pmod("doc", F.lit(parts)))
    kept = left.groupBy("bucket").cogroup(found.select("bucket", "doc", "place", "size").groupBy("bucket")).applyInArrow(
        lambda texts, spans: _kept(texts.drop(["bucket"]), spans), "doc long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    )
    return kept.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "removed", "kept")


def repeat_digest(documents: DataFrame, window: int = 50) -> DataFrame:
    """Per document its bytes, the bytes and runs removed as repeated, and the SHA-256 of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents, window).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
