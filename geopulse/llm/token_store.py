"""Token ids of a corpus in binary files, compressed by a grammar of frequent pairs (Re-Pair)."""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import file_system, map_batches, row_groups, running_total, stored
from geopulse.llm.token_ids import word_encoder
from geopulse.plans.pipeline import new_workspace

HASH_BITS = 18
#: A file is closed once it has this size, and a task reads about as much.
FILE_BYTES = 128_000_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """Symbols of a shard. Those from levels[i] on stand for the pairs found in round i; rules holds all pairs,
    and lengths the number of token ids that each expands to."""

    symbols: np.ndarray
    rules: np.ndarray
    levels: np.ndarray
    lengths: np.ndarray


def expansion_lengths(rules: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Number of token ids that each rule expands to."""
    out, first = np.ones(len(rules), np.int64), levels[0]
    for at, to in zip(levels, [*levels[1:], first + len(rules)], strict=True):
        pair = rules[at - first : to - first].astype(np.int64) - first
        out[at - first : to - first] = np.where(pair < 0, 1, out[np.maximum(pair, 0)]).sum(axis=1) if to > at else 1
    return out


def _bucket(pairs: np.ndarray) -> np.ndarray:
    return (pairs * SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def compress(ids: np.ndarray, first_symbol: int, end_id: int, rounds: int = 4, rules_per_round: int = 4096, min_count: int = 16) -> Grammar:
    """Replaces frequent neighbouring pairs by new symbols, round after round; no pair contains end_id,
    so every document keeps symbols of its own.

    Each round counts pairs in hashed buckets and then exactly within the full
    buckets. Overlapping occurrences are replaced from the left.
    """
    symbols, rules, levels, following = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], [], first_symbol
    for _ in range(rounds):
        levels.append(following)
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        bucket = _bucket(keys)
        ends = np.flatnonzero(symbols == end_id)
        ends = np.union1d(ends[ends < len(keys)], ends[ends > 0] - 1)
        counts = np.bincount(bucket, minlength=1 << HASH_BITS) - np.bincount(bucket[ends], minlength=1 << HASH_BITS)
        enough = max(min_count, int(np.partition(counts, -rules_per_round)[-rules_per_round]))
        frequent = (counts >= enough)[bucket]
        frequent[ends] = False
        at = np.flatnonzero(frequent)
        pairs, seen = np.unique(keys[at], return_counts=True)
        pairs = np.sort(pairs[seen >= enough])
        if not len(pairs):
            continue
        # A bucket tells the rule of its pair; only where pairs share a bucket they are searched for.
        rules_of = np.zeros(1 << HASH_BITS, np.int64)
        rules_of[_bucket(pairs)] = np.arange(len(pairs))
        rule = rules_of[bucket[at]]
        other = np.flatnonzero(pairs[rule] != keys[at])
        rule[other] = np.minimum(np.searchsorted(pairs, keys[at[other]]), len(pairs) - 1)
        match = pairs[rule] == keys[at]
        at, rule = at[match], rule[match]
        opens = np.diff(at, prepend=-2) > 1
        place = np.arange(len(at))
        left = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
        symbols[at[left]] = (following + rule[left]).astype(np.uint32)
        symbols = np.delete(symbols, at[left] + 1)
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        following += len(pairs)
    rules, levels = np.concatenate(rules), np.array(levels, np.int64)
    return Grammar(symbols, rules, levels, expansion_lengths(rules, levels))


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The token ids that the given symbols stand for."""
    first = grammar.levels[0]
    for level in grammar.levels[::-1]:
        rule = symbols >= level
        ends = np.cumsum(1 + rule)
        pairs = grammar.rules[symbols[rule].astype(np.int64) - first]
        out = np.repeat(symbols, 1 + rule)
        out[ends[rule] - 2], out[ends[rule] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


@dataclass(frozen=True)
class Shard:
    """One part of a file: documents in order, where their symbols end, their numbers of ids, and the grammar."""

    doc_ids: np.ndarray
    has_id: np.ndarray
    ends: np.ndarray
    totals: np.ndarray
    grammar: Grammar

    def document(self, row: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids start to stop of one document; only symbols that overlap the range are expanded."""
        own = self.grammar.symbols[self.ends[row - 1] if row else 0 : self.ends[row]]
        first = self.grammar.levels[0]
        lengths = self.grammar.lengths
        reach = np.cumsum(np.where(own < first, 1, lengths[np.maximum(own.astype(np.int64) - first, 0)]) if len(lengths) else np.ones(len(own), int))
        stop = int(self.totals[row]) if stop is None else stop
        low, high = np.searchsorted(reach, start, side="right"), np.searchsorted(reach, stop) + 1
        skipped = int(reach[low - 1]) if low else 0
        return expand(self.grammar, own[low:high])[start - skipped : stop - skipped]

    def to_bytes(self) -> bytes:
        out, g = io.BytesIO(), self.grammar
        np.savez(out, doc_ids=self.doc_ids, has_id=self.has_id, ends=self.ends, totals=self.totals, symbols=g.symbols, rules=g.rules, levels=g.levels, lengths=g.lengths)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        f = np.load(io.BytesIO(content))
        return cls(f["doc_ids"], f["has_id"], f["ends"], f["totals"], Grammar(f["symbols"], f["rules"], f["levels"], f["lengths"]))


def write_tokens(documents: DataFrame, tokenizer: str, vocabulary: int, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encodes all texts and writes them to files in ascending doc_id order; returns an index of the shards in them.

    Each text is followed by end_id; a null text counts as empty, and rows without a
    doc_id come first; rows that share a doc_id are ordered by text. doc_id must be a
    whole number. A shard holds about 4 MB of text (a longer text alone), and a file as
    many shards as fit into FILE_BYTES; it gets its name once complete. vocabulary is
    the number of the first free id. folder must be shared by all executors; by default
    it is a new one under spark.checkpoint.dir. The index has a shard's file, place in
    it, size, task and number in the task's order, and number of ids.
    """
    target = folder or new_workspace(documents.sparkSession, "tokens")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, last in row_groups(batch.column("text")):
                rows = batch.slice(first, last - first)
                ids, totals = encoder.encode(rows.column("text").to_pylist(), end_id)
                # Documents end in a mark while pairs are replaced, as the end id may also occur as a token.
                ids[np.cumsum(totals) - 1] = mark = np.uint32(0xFFFFFFFF)
                grammar = compress(ids, vocabulary, int(mark))
                ends = np.flatnonzero(grammar.symbols == mark) + 1
                grammar.symbols[ends - 1] = end_id
                known = rows.column("doc_id")
                shard = Shard(known.fill_null(0).to_numpy(), known.is_valid().to_numpy(zero_copy_only=False), ends, totals, grammar)
                yield shard.to_bytes(), int(totals.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(target)
        store.create_dir(base)
        task, made, number = TaskContext.get(), shards(batches), 0
        for first in made:
            name, index, place = f"{base}/tokens-{task.partitionId():05d}-{number:07d}.zst", [], 0
            with store.open_output_stream(f"{name}.{task.taskAttemptId()}") as f:
                for content, ids in itertools.chain([first], made):
                    packed = pa.compress(content, "zstd", asbytes=True)
                    f.write(packed)
                    index.append({"path": name, "place": place, "size": len(packed), "plain": len(content), "part": task.partitionId(), "shard": number, "ids": ids})
                    place, number = place + len(packed), number + 1
                    if place >= FILE_BYTES:
                        break
            store.move(f"{name}.{task.taskAttemptId()}", name)
            yield pa.RecordBatch.from_pylist(index)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(map_batches(ordered, run, "path string, place long, size long, plain long, part long, shard long, ids long"), "shard-list").withColumn("folder", F.lit(target))


def read_tokens(shards: DataFrame) -> DataFrame:
    """All documents of the shards: doc_id, start (ids of all documents before it) and ids (unsigned 32-bit, little-endian)."""
    count, size = shards.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = min(count, max(size // FILE_BYTES, int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    placed = running_total(shards, "part", "shard", "ids", "start").select("path", "place", "size", "plain", "folder", "start").repartition(max(1, tasks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, place, size, plain, folder, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with file_system(folder)[0].open_input_file(path) as f:
                    shard = Shard.from_bytes(pa.decompress(f.read_at(size, place), plain, "zstd", asbytes=True))
                ids = expand(shard.grammar, shard.grammar.symbols).astype("<u4")
                ends = np.cumsum(shard.totals)
                offsets = np.concatenate([[0], ends]) * 4
                parts = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(shard.doc_ids, mask=~shard.has_id), pa.array(start + ends - shard.totals), parts], ["doc_id", "start", "ids"])

    return map_batches(placed, run, "doc_id long, start long, ids binary")
