"""Near copies of documents by SimHash fingerprints, linked through an uneven pigeonhole search."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.components import connected_components
from geopulse.llm.storage import map_batches, stored

BITS = 64
#: Estimated seconds to write and shuffle one probe, and to compare one pair of fingerprints.
PROBE_COST, PAIR_COST = 1e-6, 1e-8
#: Groups of up to this many rows are compared row against row; larger ones by growing components.
SMALL_GROUP = 48


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text in UTF-8: a bit is set if over half of the shingle hashes have it.

    Words are runs of characters other than ASCII white space, with A-Z lowered.
    A text of fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    total, ones = 0, np.zeros(BITS, np.int64)
    hashes = map(lambda s: xxhash.xxh64_intdigest(b" ".join(s), seed), shingles)
    while len(part := np.fromiter(itertools.islice(hashes, 1 << 16), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Columns doc_id and fingerprint (as a signed long) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column("text"), pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", F.col("text").cast("string").alias("text")), run, f"doc_id {kind}, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint, and how many of them may differ in a probe."""

    bits: tuple[int, ...]
    radius: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def flips(self) -> list[int]:
        return [sum(1 << b for b in c) for r in range(self.radius + 1) for c in itertools.combinations(self.bits, r)]


def plan_parts(sample: np.ndarray, total: int, max_distance: int) -> list[Part]:
    """Splits the bits into parts with a radius each, so that no pair within max_distance is missed.

    By the general pigeonhole principle, radii that sum to max_distance - parts + 1
    suffice (-1 leaves a part out). Correlated bits share a part, and dynamic
    programming picks the radii with the lowest cost, estimated for total
    fingerprints from the distances within the sample. The plan affects the cost only.
    """
    sample = sample[:2048]
    signs = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float) * 2 - 1
    signs -= signs.mean(axis=0) if len(signs) else 0
    scale = np.sqrt((signs**2).sum(axis=0)) + 1e-9
    alike = np.abs(signs.T @ signs) / scale[:, None] / scale
    first, second = np.triu_indices(len(sample), 1)
    differ = sample[first] ^ sample[second]
    best: tuple[float, list[Part]] = (math.inf, [])
    for count in range(1, max_distance + 2):
        groups = _group_bits(alike, count)
        states = {0: (0.0, [])}  # sum of (radius + 1) so far: cost, parts
        for bits in groups:
            near = np.bitwise_count(differ & np.uint64(Part(bits, 0).mask))
            options = [(0, 0.0, None)]
            for radius in range(max_distance + 1):
                probes = sum(math.comb(len(bits), r) for r in range(radius + 1))
                share = ((near <= radius).sum() + 1) / (len(near) + 1)
                if probes <= 4096:
                    options.append((radius + 1, total * probes * PROBE_COST + share * total**2 / 2 * PAIR_COST, Part(bits, radius)))
            grown: dict = {}
            for (used, (cost, parts)), (more, extra, part) in itertools.product(states.items(), options):
                key, value = used + more, cost + extra
                if key <= max_distance + 1 and value < grown.get(key, (math.inf,))[0]:
                    grown[key] = (value, parts + [part] if part else parts)
            states = grown
        if max_distance + 1 in states and states[max_distance + 1][0] < best[0]:
            best = states[max_distance + 1]
    return best[1]


def _group_bits(alike: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Equal groups of bits; each starts at a free bit and takes the bits most correlated with it."""
    free, groups = list(range(BITS)), []
    for left in range(count, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left:
            group.append(free.pop(int(np.argmax(alike[np.ix_(group, free)].sum(axis=0)))))
        groups.append(tuple(sorted(group)))
    return groups


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within max_distance bits of each other, directly or in steps.

    prints has distinct fingerprints. Rows that agree on a part meet in one group.
    A group with more rows than a usual task is cut into blocks, and each pair of
    blocks becomes a group of its own. Groups return a spanning star, not all pairs.
    """
    spark = prints.sparkSession
    total = prints.count()
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(2048).collect()]
    parts = plan_parts(np.array(sample, np.int64).view(np.uint64), total, max_distance)
    keys = [F.struct(F.lit(i).alias("part"), F.lit(_signed(p.mask)).alias("mask"), F.lit(_signed(f)).alias("flip")) for i, p in enumerate(parts) for f in p.flips()]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select(
        "fingerprint",
        "k.part",
        F.col("fingerprint").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("value"),
        (F.col("k.flip") != 0).alias("probe"),
    )
    usual = total * len(keys) / int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = int(min(32768, max(512, usual / 2)))
    blocks = F.ceil(F.col("count") / block).cast("int")
    large = stored(rows.groupBy("part", "value").count().where(F.col("count") > 2 * block).select("part", "value", blocks.alias("blocks")), "large-groups")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.greatest(own, j) * F.col("blocks") + F.least(own, j))
    )
    rows = rows.join(large, ["part", "value"], "left").select("fingerprint", "probe", F.xxhash64("part", "value").alias("value"), F.explode(cells).alias("cell"))
    rows = rows.select("fingerprint", "probe", F.xxhash64("value", "cell").alias("group")).repartition("group").sortWithinPartitions("group", "probe")
    return map_batches(rows, lambda batches: _link_groups(batches, max_distance), "a long, b long")


def _link_groups(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows that arrive sorted by group, members before probes."""
    rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "fingerprint", "probe")]
            rest = tuple(np.concatenate([a, b.view(a.dtype)]) for a, b in zip(rest, new, strict=True))
        group = rest[0]
        ready = len(group) if batch is None else int(np.searchsorted(group, group[-1])) if len(group) else 0
        if ready:
            a, b = _links(*(x[:ready] for x in rest), max_distance)
            rest = tuple(x[ready:] for x in rest)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _links(group: np.ndarray, prints: np.ndarray, probe: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(starts, append=len(group))
    found = [_grow(prints[s : s + n], max_distance) for s, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True)]
    at = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes) & ~probe)
    for step in range(1, SMALL_GROUP):
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        found.append((prints[near], prints[near + step]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    differ = a != b
    return a[differ], b[differ]


def _grow(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Star links of the components: each found row looks for neighbours among the rows not yet found."""
    left, a, b = np.unique(prints), [], []
    while len(left):
        root, left, front = left[0], left[1:], left[:1]
        while len(front) and len(left):
            near = np.bitwise_count(left ^ front[0]) <= max_distance
            found, left = left[near], left[~near]
            a.append(found)
            b.append(np.full(len(found), root))
            front = np.concatenate([front[1:], found])
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def near_copy_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Groups of near copies: doc_id, fingerprint (16 hex digits) and component_id, the group's smallest doc_id.

    Two documents are linked if their fingerprints differ in at most max_distance
    bits, and a group holds everything reachable over links. A null or blank text
    has fingerprint zero and is linked like any other. Rows with a null doc_id are
    returned, but never name a group unless all its ids are null. An empty table
    gives an empty result; columns other than doc_id and text are not read.
    """
    prints = stored(with_fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = stored(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")), "rooted-fingerprints")
    lowest = stored(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "components")
    named = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Rows that share a doc_id share its fate; rows without one stay.
    """
    groups = near_copy_groups(documents, shingle_words, max_distance)
    return documents.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
