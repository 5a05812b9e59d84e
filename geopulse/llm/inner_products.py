"""Exact search for the highest inner products, pruned by vector length and residual bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.vectors import best_rows, search_shards, usable_vectors

QUERY_TILE, FIRST_TILE, TILE = 512, 128, 2048
#: Shares of the coordinates after which a product is bounded.
STEPS = (0.5, 0.75, 0.875, 0.95)


def highest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nearest: int) -> tuple[np.ndarray, ...]:
    """Per query, the rows of vectors with the highest inner products, without the query's own id.

    queries and vectors hold whole numbers. Vectors are visited by descending
    length. After an SVD rotation the leading coordinates carry most of a product,
    and Cauchy-Schwarz bounds the rest. Partial sums grow in steps, and a vector whose
    bound falls below all present lowest scores is left out of the next step; a product
    is computed in full only if the last bound reaches the query's lowest score. Scores
    beyond 64 bits become the nearest 64-bit number.
    """
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    rotation = np.linalg.svd(vectors.T @ vectors)[0]
    turned, length = vectors @ rotation, np.linalg.norm(vectors, axis=1)
    steps = sorted({max(1, round(vectors.shape[1] * s)) for s in STEPS})
    rest = {lead: np.linalg.norm(turned[:, lead:], axis=1) for lead in steps}
    exact = np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] < 2**53
    out = []
    for q in range(0, len(queries), QUERY_TILE):
        asking, own = queries[q : q + QUERY_TILE], query_ids[q : q + QUERY_TILE]
        asked = asking @ rotation
        q_length, q_rest = np.linalg.norm(asking, axis=1), {lead: np.linalg.norm(asked[:, lead:], axis=1) for lead in steps}
        lowest = np.full(len(asking), -np.inf)
        best = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, np.int64))
        at, step = 0, FIRST_TILE
        while at < len(vectors):
            # A relative margin covers the rounding of the bounds.
            active = np.flatnonzero(q_length * length[at] * (1 + 1e-9) >= lowest)
            if not len(active):
                break
            columns, done, partial = np.arange(at, min(at + step, len(vectors))), 0, 0.0
            for lead in steps:
                partial = partial + asked[active, done:lead] @ turned[columns, done:lead].T
                slack = 1e-9 * q_length[active, None] * length[columns]
                hit = partial + q_rest[lead][active, None] * rest[lead][columns] + slack >= lowest[active, None]
                some = hit.any(axis=0)
                columns, partial, hit, done = columns[some], partial[:, some], hit[:, some], lead
            hit &= own[active, None] != ids[columns]
            row, column = np.nonzero(hit)
            if exact:
                score = (asking[active] @ vectors[columns].T)[row, column].astype(np.int64)
            else:
                whole = np.array([[int(x) for x in v] for v in asking[active]], object) @ np.array([[int(x) for x in v] for v in vectors[columns]], object).T
                score = np.array([min(max(int(x), -(2**63) + 1), 2**63 - 1) for x in whole[row, column]], np.int64)
            best = tuple(np.concatenate(x) for x in zip(best, (active[row], ids[columns[column]], score), strict=True))
            keep = best_rows(best[0], best[1], -best[2], nearest)
            best = tuple(x[keep] for x in best)
            full = np.bincount(best[0], minlength=len(asking)) >= nearest
            worst = np.full(len(asking), np.inf)
            np.minimum.at(worst, best[0], best[2].astype(float))
            lowest = np.where(full, worst, -np.inf)
            at, step = at + step, min(2 * step, TILE)
        out.append((own[best[0]], best[1], best[2]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_products(table: DataFrame, queries: DataFrame, nearest: int = 10, scale: int = 1024) -> DataFrame:
    """The nearest highest inner products per query, over components floor(scale * x): query_id, rank, vec_id, score.

    table and queries have vec_id and embedding. Rows that are null, empty, of an
    unusual length or not finite take no part; a query is not compared with its own
    id, and ties go to the smaller vec_id. Rows that repeat an id count once.
    """
    # rint keeps large numbers as doubles, where floor would turn them into 64-bit integers.
    whole = F.transform("embedding", lambda x: F.rint(x * scale) - (F.rint(x * scale) > x * scale).cast("double"))
    vectors, asked = (t.select("vec_id", whole.alias("embedding")) for t in usable_vectors(table, queries))
    return search_shards(vectors, asked, lambda *x: highest_products(*x, nearest), nearest, "long", ascending=False)
