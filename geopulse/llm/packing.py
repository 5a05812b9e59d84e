"""Packs tokenised documents into sequences of a fixed length: cutting-stock patterns, then a filling stream."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.storage import map_batches, row_groups, running_total, stored
from geopulse.llm.token_ids import word_encoder

#: Length classes per sequence. A piece is planned at the upper end of its class.
UNITS = 128


@dataclass(frozen=True)
class Pattern:
    """How many pieces of each class one sequence takes, and how many sequences follow the pattern."""

    pieces: dict[int, int]
    sequences: int


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The pieces worth most within one sequence; prices[c - 1] is that of a piece of c units (unbounded knapsack)."""
    value, last = np.zeros(UNITS + 1), np.zeros(UNITS + 1, int)
    for room in range(1, UNITS + 1):
        options = prices[:room] + value[room - 1 :: -1][:room]
        last[room] = int(np.argmax(options)) + 1
        value[room] = options[last[room] - 1]
    pieces, room = np.zeros(UNITS), UNITS
    while room > 0:
        pieces[last[room] - 1] += 1
        room -= last[room]
    return float(value[UNITS]), pieces


def solve_patterns(demand: np.ndarray, tolerance: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used in the linear program that covers demand with the fewest sequences.

    Column generation by the revised simplex method: the dual prices of the present
    patterns go to the knapsack, which returns the pattern worth adding, until none
    is. demand[c - 1] is the number of pieces of c units.
    """
    sizes = np.arange(1, UNITS + 1)
    basis = np.diag(UNITS // sizes).astype(float)
    demand = demand + 1e-7 * sizes  # keeps two patterns from leaving at once, which could cycle
    while True:
        prices = np.linalg.solve(basis, np.ones(UNITS))  # rows of the basis are patterns
        value, pattern = best_pattern(np.maximum(prices, 0))
        if value <= 1 + tolerance:
            return basis, np.maximum(np.linalg.solve(basis.T, demand), 0)
        used, change = np.linalg.solve(basis.T, np.stack([demand, pattern * (prices > 0)], axis=1)).T
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[int(np.argmin(ratio))] = pattern * (prices > 0)


def plan_patterns(counts: dict[int, int], tokens: int, length: int) -> list[Pattern]:
    """Whole-number patterns for the pieces per class; they leave enough pieces over to fill their own gaps.

    tokens is the true length of all pieces. If patterns alone needed S sequences,
    a share 1 - tokens / (S * length) of the pieces is left out to fill them.
    """
    demand = np.array([counts.get(c, 0) for c in range(1, UNITS + 1)], float)
    if not demand.any():
        return []
    patterns, used = solve_patterns(demand)
    kept = min(1.0, tokens / (used.sum() * length))
    return [Pattern({int(c) + 1: int(p[c]) for c in np.flatnonzero(p)}, int(n * kept)) for p, n in zip(patterns, used, strict=True) if n * kept >= 1]


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Stored pieces of at most length ids of every document: doc_id, doc_tokens, start, length, ids, piece, part.

    ids are little-endian unsigned 32-bit numbers. piece numbers the rows and part
    groups them as they were written, so both stay the same when a task is repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, last in row_groups(batch.column("text")):
                rows = batch.slice(first, last - first)
                ids, totals = encoder.encode(rows.column("text").to_pylist(), end_id)
                cuts = -(-totals // length)
                owner = np.repeat(np.arange(len(totals)), cuts)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * length
                size = np.minimum(length, totals[owner] - start)
                binary = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(np.cumsum([0, *(4 * size)]).astype(np.int64)), pa.py_buffer(ids)])
                columns = [pc.take(rows.column("doc_id"), pa.array(owner)), pa.array(totals[owner]), pa.array(start), pa.array(size), pc.cast(binary, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_tokens", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = map_batches(texts, run, f"doc_id {kind}, doc_tokens long, start long, length long, ids binary")
    return stored(pieces.withColumn("piece", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "token-pieces")


def pack(documents: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Sequences of token ids: one row per piece with doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Every id of every document, and end_id after each, lies in exactly one piece;
    offsets within a sequence have no gaps. Only the last sequence may be noticeably
    short. Documents that follow a pattern stay whole up to length ids; the rest form
    a stream that is cut to fill the gaps. A null or empty text is the end id alone.
    doc_id may be null or repeated: each row is a document. Other columns are not read.
    length must be a multiple of the number of classes.
    """
    pieces = token_pieces(documents, tokenizer, end_id, length)
    spark, unit = documents.sparkSession, length // UNITS
    # Pieces of up to two classes waste much of their class, so they go to the stream; full ones are a sequence each.
    kind = F.when(F.col("length") == length, 0).when(F.col("length") > 2 * unit, F.ceil(F.col("length") / unit).cast("int")).otherwise(-1)
    plain = pieces.select("piece", "part", "length", kind.alias("kind"))
    classes = {r["kind"]: r for r in plain.groupBy("kind").agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).collect()}
    full = classes[0]["n"] if 0 in classes else 0
    planned = {k: r["n"] for k, r in classes.items() if k > 0}
    patterns = plan_patterns(planned, sum(r["tokens"] for k, r in classes.items() if k > 0), length)

    # Slots: ranks from low up to high of a class lie in sequences from first on, take of them in each.
    slots, taken, first = [(0, 0, full, 0, 1)], dict.fromkeys(planned, 0), full
    for p in patterns:
        for c, take in p.pieces.items():
            high = min(planned.get(c, 0), taken.get(c, 0) + take * p.sequences)
            if high > taken.get(c, 0):
                slots.append((c, taken[c], high, first, take))
                taken[c] = high
        first += p.sequences
    slots = spark.createDataFrame(slots, "kind int, low long, high long, first long, take long")
    ranked = running_total_by_kind(plain)
    slot = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    ranked = ranked.join(F.broadcast(slots).withColumnRenamed("kind", "slot_kind"), (F.col("kind") == F.col("slot_kind")) & slot, "left")  # at most UNITS ** 2 slots
    placed = stored(ranked.select("piece", "part", "length", (F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("take"))).alias("sequence_id")), "placed-pieces")

    inside = Window.partitionBy("sequence_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence_id is not null").withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    whole = whole.select("piece", F.lit(0).cast("long").alias("skip"), "length", "sequence_id", "offset")
    stream = placed.where("sequence_id is null").select("piece", "part", "length")
    gaps = placed.where("sequence_id is not null").groupBy("sequence_id").agg(F.sum("length").alias("offset")).where(F.col("offset") < length)
    plan = whole.unionByName(fill(stream, gaps, first, length))
    out = pieces.select("piece", "doc_id", "doc_tokens", "start", "ids").join(plan, "piece")
    return out.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        "length",
        F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * length as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def running_total_by_kind(pieces: DataFrame) -> DataFrame:
    """Adds rank: the number of earlier pieces of the same kind. A frequent kind is ranked part by part."""
    within = Window.partitionBy("kind", "part").orderBy("piece")
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("kind", "part").count().select("kind", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["kind", "part"])
    return ranked.withColumn("rank", F.col("_rank") + F.col("_before")).drop("_rank", "_before")


def fill(stream: DataFrame, gaps: DataFrame, first: int, length: int) -> DataFrame:
    """Lays the stream of pieces end to end into the gaps, then into new sequences from number first on."""
    pieces = stored(running_total(stream, "part", "piece", "length", "at"), "stream")
    gaps = gaps.select("sequence_id", "offset", (length - F.col("offset")).alias("room"), F.floor(F.col("sequence_id") / 1024).alias("part"))
    gaps = stored(running_total(gaps, "part", "sequence_id", "room", "at").select("sequence_id", "offset", "room", "at"), "gaps")
    need, have = (x.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0] for x, c in ((pieces, "length"), (gaps, "room")))
    more = pieces.sparkSession.range(max(0, -(-(need - have) // length))).select(
        (F.col("id") + first).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(length).cast("long").alias("room"), (F.col("id") * length + have).alias("at")
    )
    gaps = gaps.unionByName(more).select("sequence_id", "offset", F.col("at").alias("gap"), (F.col("at") + F.col("room")).alias("gap_end"))

    def blocks(start: str, end: str):
        return F.explode(F.sequence(F.floor(F.col(start) / length), F.floor((F.col(end) - 1) / length))).alias("block")

    pieces = pieces.select("piece", "at", (F.col("at") + F.col("length")).alias("end"))
    both = pieces.select("*", blocks("at", "end")).join(gaps.select("*", blocks("gap", "gap_end")), "block")
    start, end = F.greatest("at", "gap"), F.least("end", "gap_end")
    both = both.where((start < end) & (F.floor(start / length) == F.col("block")))  # once, where the overlap begins
    return both.select("piece", (start - F.col("at")).alias("skip"), (end - start).alias("length"), "sequence_id", (F.col("offset") + start - F.col("gap")).alias("offset"))
