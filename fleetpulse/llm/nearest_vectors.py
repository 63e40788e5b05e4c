"""Nearest vectors by inner product, found through forests of sorted hash strings.

The vectors are dealt into blocks, and each block has a forest: every tree
hashes the vectors to strings of random bits, in which near vectors agree more
often, and keeps them sorted, so that equal prefixes lie side by side. A query
first meets the vectors that share the longest prefix with it in any tree, then
all trees shorten the prefix together, bit by bit, which brings more candidates,
until a vector as near as the last one wanted would hardly have been missed.
Close copies end the search after a few bits; evenly spread vectors, which no
hash can tell apart, end it near the root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task compares; both are held in its memory.
BLOCK_ROWS = 8192
TREES = 32
BITS = 32
# Accepted chance that no tree brings a vector as near as the last one wanted.
MISS = 0.05
_QUERIES_AT_ONCE = 256
_PAIRS_AT_ONCE = 4096


def hash_strings(vectors: np.ndarray, seed: int = 42) -> np.ndarray:
    """One string of ``BITS`` bits per tree (rows) and vector: the sides of random planes it lies on."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS))
    sides = np.packbits(vectors @ planes > 0, axis=1).reshape(len(vectors), TREES, BITS // 8)
    return np.ascontiguousarray(sides.view(">u4")[:, :, 0].T.astype(np.uint32))


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with one more component that puts all of them on a sphere.

    A query has 0 there, so angles on the sphere rank vectors by inner product.
    """
    rest = radius**2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.c_[vectors, np.sqrt(np.maximum(rest, 0))]


class Forest:
    """The trees of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.radius = float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max()))
        strings = hash_strings(on_sphere(vectors, self.radius))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _longest_match(self, strings: np.ndarray) -> int:
        """The longest prefix that any query shares with any vector in a tree."""
        longest = 0
        for tree, some in zip(self.strings, strings, strict=True):
            at = np.searchsorted(tree, some)
            for near in (np.maximum(at - 1, 0), np.minimum(at, len(tree) - 1)):
                longest = max(longest, BITS - int((tree[near] ^ some).min()).bit_length())
        return longest

    def _runs(self, strings: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, where the vectors lie that share the query's first ``depth`` bits."""
        free = np.uint32((1 << (BITS - depth)) - 1)
        low, high = strings & ~free, strings | free
        pairs = list(zip(self.strings, low, high, strict=True))
        first = np.array([np.searchsorted(tree, a) for tree, a, _ in pairs])
        return first, np.array([np.searchsorted(tree, b, side="right") for tree, _, b in pairs])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Inner products of each query with the vectors it met, -inf for the others.

        ``own`` marks (query, vector) pairs to leave out.
        """
        scores = np.full(own.shape, -np.inf)
        met = own.copy()
        strings = hash_strings(np.c_[queries, np.zeros(len(queries))])
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        active = np.arange(len(queries))
        depth = self._longest_match(strings)
        first = last = np.array(list(map(np.searchsorted, self.strings, strings)))
        while len(active):
            lower, upper = self._runs(strings[:, active], depth)
            # What the shorter prefix adds lies on both sides of the run of the longer one.
            begins, sizes = np.stack([lower, last]).ravel(), np.stack([first - lower, upper - last]).ravel()
            first, last = lower, upper
            if sizes.any():
                row = np.repeat(np.arange(len(sizes)), sizes)
                tree, query = np.divmod(row % lower.size, len(active))
                at = np.arange(len(row)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
                fresh = np.zeros(own.shape, bool)
                fresh[active[query], self.order[tree, at]] = True
                fresh &= ~met
                met |= fresh
                query, vector = np.nonzero(fresh)
                for start in range(0, len(query), _PAIRS_AT_ONCE):
                    q, v = query[start : start + _PAIRS_AT_ONCE], vector[start : start + _PAIRS_AT_ONCE]
                    scores[q, v] = np.einsum("ij,ij->i", queries[q], self.vectors[v])
            if depth == 0:
                break
            # From this inner product on, a vector shares the prefix in some tree with a chance of 1 - MISS.
            agree = (1 - MISS ** (1 / TREES)) ** (1 / depth)
            surely_met = np.cos(np.pi * (1 - agree)) * lengths[active] * self.radius
            unsure = np.count_nonzero(met[active], axis=1) < k
            full = np.flatnonzero(~unsure)
            unsure[full] = np.count_nonzero(scores[active[full]] >= surely_met[full, None], axis=1) < k
            active, first, last = active[unsure], first[:, unsure], last[:, unsure]
            depth -= 1
        return scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _search_block(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            # In order of id, so that ties fall to the smaller one; a repeated id counts once.
            ids, rows = np.unique(vectors.column("vec_id").to_numpy(), return_index=True)
            asked, query_rows = np.unique(queries.column("vec_id").to_numpy(), return_index=True)
            forest, asking = Forest(_matrix(vectors.column("vector"))[rows]), _matrix(queries.column("vector"))[query_rows]
            for start in range(0, len(asked), _QUERIES_AT_ONCE):
                some = asked[start : start + _QUERIES_AT_ONCE]
                scores = forest.search(asking[start : start + _QUERIES_AT_ONCE], some[:, None] == ids, k)
                nearest = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(scores, nearest, axis=1)
                query, place = np.nonzero(score > -np.inf)
                found.append((some[query], ids[nearest[query, place]], score[query, place]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both tables have ``vec_id`` and an array of numbers, ``vector``. Returns
    ``query_id``, ``rank`` (from 1; ties go to the smaller vec_id), ``vec_id``
    and ``score``, the inner product in double precision. A query never finds
    the row with its own id. Null ids, and vectors that are null, zero or hold
    a null or non-finite number, take no part; a repeated id counts once;
    vectors meet only those of their own length. Without candidates a query
    has no rows. Other columns are ignored.

    Every query searches the forest of every block of ``BLOCK_ROWS`` vectors;
    only the best ``k`` of each block move on.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = f"forall({vector}, x -> x is not null and abs(x) < double('infinity'))"
        return df.where(f"vec_id is not null and {whole} and exists({vector}, x -> x != 0)").selectExpr(
            "cast(vec_id as long) as vec_id", f"cast({vector} as array<double>) as vector", f"size({vector}) as length"
        )

    vectors, queries = usable(vectors), usable(queries)
    n_vectors, n_queries = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (vectors, queries))
    block, asked = (f"pmod(xxhash64(vec_id), {n})" for n in (n_vectors, n_queries))
    keys = ["length", "block", "asked"]

    def dealt(df: DataFrame, block: str, asked: str) -> DataFrame:
        placed = df.selectExpr("*", f"{block} as block", f"{asked} as asked")
        return placed.repartition(n_vectors * n_queries, *keys).groupBy(*keys)

    every_block, every_asked = (f"explode(sequence(0L, {n - 1}L))" for n in (n_vectors, n_queries))
    found = (
        dealt(vectors, block, every_asked)
        .cogroup(dealt(queries, every_block, asked))
        .applyInArrow(_search_block(k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(f"rank <= {k}")
    return ranked.select("query_id", "rank", "vec_id", "score")
