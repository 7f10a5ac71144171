"""Exact search for the vectors with the highest inner product.

Distances from every vector to a set of pivot vectors are worked out once. Candidates that
lie near each other, as seen from the pivots, form a block. By the triangle inequality the
distance between a query and a candidate is at least the difference of their distances to
any pivot; with the vectors' lengths that bounds the inner products of a whole block from
above. Blocks are evaluated in the order of their bounds, each for those queries only whose
current top it can still reach.

Components are quantised to whole numbers first, so inner products are exact, and
bounds are widened by more than floating-point rounding can take from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.session import ensure_checkpoint_dir

PIVOTS = 64
# Candidates held by a task at once, those of a block, and queries answered together.
PART_ROWS = 1 << 17
BLOCK = 2048
QUERIES = 512
# Largest share of a squared distance that floating-point rounding can change.
SLACK = 1e-9


def quantised(
    vectors: DataFrame, is_query: Column, scale: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Columns vec_id (long), parts (array of long, each floor(scale * component)) and
    asks (whether the row meets ``is_query``), without rows whose vector is null, or holds a null or non-finite component."""
    parts = F.col(vector_column).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    asks = F.coalesce(is_query, F.lit(False)).alias("asks")
    return vectors.where(F.coalesce(finite, F.lit(False))).select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("parts"), asks)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Of each row to each pivot."""
    squared = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def highest(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query's scores the ``k`` best, equal ones by smaller id; sorted by query and rank."""
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    kept = np.arange(len(queries)) - np.searchsorted(queries, queries) < k
    return queries[kept], ids[order][kept], scores[order][kept]


def first_copies(numbers: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` smallest ids of each set of equal vectors."""
    # The additional column is for vectors without components.
    whole = np.concatenate([np.zeros((len(rows), 1)), rows], axis=1)
    same = np.unique(whole.view(f"V{whole.itemsize * whole.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((numbers, ids, same))
    same = same[order]
    return order[np.arange(len(same)) - np.searchsorted(same, same) < most]


class Candidates:
    """Vectors of one length in blocks, with each block's least and largest distance to
    every pivot. Components are whole numbers held as floats: exact while inner products
    stay below 2**53. ``numbers`` tell vectors with the same id apart. Of equal vectors only
    those are held that can be among the ``k`` best."""

    def __init__(self, numbers: np.ndarray, ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray, k: int):
        own = first_copies(numbers, ids, rows, k + 1)
        numbers, ids, rows = numbers[own], ids[own], rows[own]
        table = distances(rows, pivots)
        nearest = table.argmin(1) if len(pivots) else np.zeros(len(ids), int)
        order = np.lexsort((table.min(1, initial=np.inf), nearest))
        self.k, self.pivots, self.numbers, self.ids = k, pivots, numbers[order], ids[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        table = table[order]
        self.least, self.most = (edge.reduceat(table, self.starts) for edge in (np.minimum, np.maximum))
        squares = (rows**2).sum(1)[order]
        self.squares = np.maximum.reduceat(squares, self.starts)
        # Single precision is exact while no inner product can reach 2**24.
        self.small = squares.max() < 1 << 24
        self.rows = rows[order].astype(np.float32 if self.small else float)
        self.by_number = np.argsort(self.numbers)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with each block."""
        least = np.zeros((len(queries), len(self.starts)))
        for own, low, high in zip(distances(queries, self.pivots).T[:, :, None], self.least.T, self.most.T, strict=True):
            np.maximum(least, np.maximum(low - own, own - high), out=least)
        # |q - c|^2 = |q|^2 + |c|^2 - 2 q.c, so a least distance gives a highest score.
        squares = self.squares + (queries**2).sum(1)[:, None]
        return (squares - least**2) / 2 + SLACK * squares

    def top(self, numbers: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best candidates of each query other than itself: the query's place in
        ``queries``, the candidate's id and the score."""
        k, bounds = self.k, self.bounds(queries)
        small = self.small and (queries**2).sum(1).max() < 1 << 24
        rows, asking = (self.rows, queries.astype(np.float32)) if small else (self.rows.astype(float, copy=False), queries)
        found = self.by_number[np.searchsorted(self.numbers, numbers, sorter=self.by_number) % len(self.ids)]
        itself = np.where(self.numbers[found] == numbers, found, -1)
        best = np.array([], int), np.array([], np.int64), np.array([], rows.dtype)
        reached = np.full(len(queries), -np.inf)
        for block in np.argsort(-bounds.mean(0)):
            start = self.starts[block]
            asks = np.flatnonzero(bounds[:, block] >= reached)
            if not len(asks):
                continue
            scores = asking[asks] @ rows[start : start + BLOCK].T
            own = itself[asks] - start
            inside = np.flatnonzero((own >= 0) & (own < scores.shape[1]))
            scores[inside, own[inside]] = -np.inf
            least = reached[asks]
            if scores.shape[1] > k and np.isinf(least).any():
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            hits = np.flatnonzero(scores >= np.maximum(least, np.finfo(scores.dtype).min).astype(scores.dtype)[:, None])
            if len(hits):
                at, candidate = np.divmod(hits, scores.shape[1])
                new = asks[at], self.ids[start + candidate], scores.ravel()[hits]
                best = highest(*map(np.concatenate, zip(best, new, strict=True)), k)
                last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
                reached[best[0][last]] = best[2][last]
        return best


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For every row of ``vectors`` that meets ``is_query``, the ``k`` other rows with
    the highest inner product of components floor(scale * x); equal scores by smaller
    id. Columns query_id, rank (from 1), vec_id, score.

    Vectors that are null, or hold null or non-finite components, take no part; nor do
    rows with a null id. Only vectors of the same length are compared. Rows with
    the same id are vectors of their own: each is a candidate for the others, and each
    that is a query has its own ranks. A query with fewer than ``k`` candidates returns
    all of them.

    Candidates are dealt into parts that fit a task, each of which sees every query.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = quantised(vectors, is_query, scale, id_column, vector_column).where("vec_id is not null")
    # Stored, so that each row keeps its number.
    rows = rows.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    # Any vectors do as pivots; these are spread like the table, and always the same.
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "parts").limit(PIVOTS).collect()
    pivots = spark.sparkContext.broadcast([row.parts for row in chosen])
    count = rows.count()
    dealt = max(-(-count // PART_ROWS), min(spark.sparkContext.defaultParallelism, count // 1024), 1)
    part = F.pmod(F.xxhash64("number"), F.lit(dealt))
    size = F.size("parts").alias("size")
    held = rows.select(part.alias("part"), size, F.lit(False).alias("asks"), "number", "vec_id", "parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(dealt - 1).cast("long")))
    asks = rows.where("asks").select(every.alias("part"), size, F.lit(True).alias("asks"), "number", "vec_id", "parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, numbers, ids, blocks, candidates = None, [], [], [], None
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in range(3)], 1)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if start == end:
                    continue
                group, asking = tuple(keys[start, :2].tolist()), keys[start, 2]
                rows, names = (batch.column(n)[start:end].to_numpy() for n in (3, 4))
                block = batch.column(5)[start:end].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(names), group[1])
                if group != key:
                    key, numbers, ids, blocks, candidates = group, [], [], [], None
                if not asking:
                    numbers.append(rows)
                    ids.append(names)
                    blocks.append(block)
                    continue
                if candidates is None:
                    if not ids:
                        continue
                    same = [own for own in pivots.value if len(own) == key[1]]
                    candidates = Candidates(*map(np.concatenate, (numbers, ids, blocks)), np.array(same, float).reshape(len(same), key[1]), k)
                    numbers, ids, blocks = [], [], []
                # Queries near the same pivot can leave out the same blocks.
                near = distances(block, candidates.pivots).argmin(1) if len(candidates.pivots) else np.zeros(len(names), int)
                order = np.argsort(near, kind="stable")
                for some in np.split(order, range(QUERIES, len(order), QUERIES)):
                    places, best, scores = candidates.top(rows[some], block[some])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "query": pa.array(rows[some][places]),
                            "query_id": pa.array(names[some][places]),
                            "vec_id": pa.array(best),
                            "score": pa.array(scores.astype(np.int64)),
                        }
                    )

    together = held.union(asks).repartitionById(dealt, F.col("part").cast("int")).sortWithinPartitions("part", "size", "asks")
    best = together.mapInArrow(run, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
