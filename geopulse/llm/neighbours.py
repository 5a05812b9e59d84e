"""Approximate nearest neighbours: learned binary codes, indexed by their parts, then ranked by true distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.vectors import best_rows, search_shards, usable_vectors

PARTS = 8  # of the 64-bit code, one byte each
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class BinaryCoder:
    """Turns a vector into the signs of its rotated, centred coordinates; radius is the Hamming distance to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=int)


def learn_coder(sample: np.ndarray, nearest: int = 10, recall: float = 0.995, rounds: int = 30) -> BinaryCoder:
    """Learns the rotation by iterative quantisation, and the radius that holds recall of the sample's true neighbours.

    Vectors with fewer than 64 coordinates are first spread over 64 by a fixed random
    map with orthogonal columns. Neighbours in a larger table are closer than in the
    sample, so the radius errs on the safe side.
    """
    random = np.random.default_rng(0)
    width = 8 * PARTS
    centre = sample.mean(axis=0)
    axes = np.linalg.svd((sample - centre).T @ (sample - centre))[0][:, :width]
    spread = np.linalg.qr(random.standard_normal((width, width)))[0]
    projected = (sample - centre) @ axes
    turn = spread[: axes.shape[1]]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0), full_matrices=False)
        turn = left @ right
    coder = BinaryCoder(centre, axes @ turn, width)
    codes, reach = coder.codes(sample), [0]
    for i in range(0, len(sample), max(1, len(sample) // 256)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance, kind="stable")[: min(nearest, len(sample) - 1)]
        reach += hamming(codes[near], codes[i]).tolist()
    return BinaryCoder(centre, axes @ turn, int(np.quantile(reach, recall, method="higher")))


def search_codes(coder: BinaryCoder, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nearest: int) -> tuple[np.ndarray, ...]:
    """Per query, the nearest of all vectors whose codes lie within the radius.

    Each byte of the codes has an index from its value to the rows. Two codes within
    radius r agree on some byte within r // PARTS bits, so only those values are
    probed. Where fewer than nearest rows are found, the radius grows.
    """
    codes, asked = coder.codes(vectors), coder.codes(queries)
    rows = np.argsort(codes, axis=0, kind="stable")
    starts = np.stack([np.searchsorted(codes[rows[:, p], p], np.arange(257)) for p in range(PARTS)])
    out = []
    for own, query, code in zip(query_ids, queries, asked, strict=True):
        radius = coder.radius
        while True:
            seen = np.zeros(len(ids), bool)
            for p in range(PARTS):
                # The first parts may differ by one bit more than the others, which together excludes a miss.
                reach = radius // PARTS - (p > radius % PARTS)
                for value in np.flatnonzero(BYTE_DISTANCE[code[p]] <= reach) if reach >= 0 else ():
                    seen[rows[starts[p, value] : starts[p, value + 1], p]] = True
            near = np.flatnonzero(seen)
            near = near[(hamming(codes[near], code) <= radius) & (ids[near] != own)]
            if len(near) >= nearest or radius >= 8 * PARTS:
                break
            radius += 4
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = best_rows(np.zeros(len(near), int), ids[near], distance, nearest)
        out.append((np.full(len(best), own), ids[near][best], distance[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest_neighbours(table: DataFrame, queries: DataFrame, nearest: int = 10, sample_rows: int = 4096) -> DataFrame:
    """About the nearest rows of table to each query by Euclidean distance: query_id, rank, vec_id, score.

    The coder is learned from sample_rows rows, chosen by a hash of their id; every
    row is indexed. Rows that are null, zero, empty, of an unusual length or not
    finite take no part; a query is not compared with its own id, and ties go to the
    smaller vec_id. Rows that repeat an id count once. score is the true distance.
    """
    vectors, asked = (t.where(F.exists("embedding", lambda x: x != 0)) for t in usable_vectors(table, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    rows = np.array(sample.column("embedding").to_pylist(), float)
    coder = learn_coder(rows, nearest) if len(rows) else None
    return search_shards(vectors, asked, lambda *x: search_codes(coder, *x, nearest), nearest, "double", ascending=True)
