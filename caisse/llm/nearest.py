"""Approximate nearest neighbours by collision counting.

Random planes are the hash functions: two vectors collide where they lie on the
same side of a plane, and the smaller their angle, the more often they do. The
sides are kept as bits, so that a query's collisions with a whole block of
vectors are counted a machine word at a time. Only vectors that collide often
enough are verified with the exact measure. How often is enough is learned from
an exact search for a few of the queries; the larger the table, the nearer its
nearest vectors, and the smaller the share that is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
QUERY_STEP = 20
# components of a block of vectors
BLOCK_VALUES = 1 << 22
# rows packed together, and queries answered together at least
PACKED_ROWS = 1024
# one less than four words of bits, so that a count of them fits a byte
PLANES = 255
# queries of a batch that are searched exactly, and the share of their neighbours that may collide too rarely
PILOTS = 64
MISSED = 0.03
# verified at least: so many times the neighbours wanted
VERIFIED_TIMES = 20
# queries and vectors compared at once, so that their counts stay in the processor's cache
TILE = 16, 4096


class HashedVectors:
    """A block of vectors, by ascending id, and the sides of random planes that they lie on."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, neighbours: int):
        rows = np.argsort(ids, kind="stable")
        # of equal vectors, only the smallest ids can be among a query's nearest; one of them may be its own
        whole = np.ascontiguousarray(vectors[rows]).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        alike = np.argsort(whole, kind="stable")
        first = np.ones(len(rows), bool)
        first[neighbours + 1 :] = whole[alike[neighbours + 1 :]] != whole[alike[: -neighbours - 1]]
        rows = rows[np.sort(alike[first])]
        self.ids, self.vectors, self.longest, self.neighbours = ids[rows], vectors[rows], longest, neighbours
        size = vectors.shape[1] + 1
        draws = np.random.default_rng(7).normal(size=(-(-PLANES // size), size, min(size, PLANES)))
        self.planes = np.hstack(np.linalg.qr(draws)[0])[:, :PLANES]
        # one more component makes all lengths equal, so that the largest product is the smallest angle
        self.sides = self._sides(self.vectors, np.sqrt(np.maximum(longest**2 - (self.vectors**2).sum(1), 0)))

    def _sides(self, vectors: np.ndarray, more: np.ndarray | float) -> np.ndarray:
        """One row per word of bits, one column per vector."""
        above = vectors @ self.planes[:-1] + np.multiply.outer(more, self.planes[-1]) > 0
        return np.ascontiguousarray(np.packbits(above, axis=1).view(np.uint64).T)

    def _apart(self, sides: np.ndarray) -> np.ndarray:
        """Per query and vector, the planes on whose sides they do not collide."""
        apart = np.empty((sides.shape[1], len(self.ids)), np.uint8)
        for a in range(0, len(self.ids), TILE[1]):
            part = slice(a, a + TILE[1])
            apart[:, part] = sum(np.bitwise_count(mine[:, None] ^ theirs[part]) for mine, theirs in zip(sides, self.sides, strict=True))
        return apart

    def _allowed(self, vectors: np.ndarray, sides: np.ndarray, wanted: int) -> int:
        """Missing collisions that all but a share of MISSED of the exact neighbours of some queries stay within."""
        wanted, apart = min(wanted, len(self.ids)), []
        chosen = range(0, len(vectors), -(-len(vectors) // PILOTS))
        for a in range(0, len(chosen), TILE[0]):
            some = list(chosen[a : a + TILE[0]])
            nearest = np.argpartition(-(vectors[some] @ self.vectors.T), wanted - 1, axis=1)[:, :wanted]
            apart.append(np.take_along_axis(self._apart(sides[:, some]), nearest, 1).ravel())
        return int(np.quantile(np.concatenate(apart), 1 - MISSED, method="higher"))

    def nearest(self, queries: np.ndarray, vectors: np.ndarray, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per query its id, repeated, and the ids and products of its nearest vectors, where this is one of so many like blocks."""
        sides = self._sides(vectors, 0.0)
        allowed = self._allowed(vectors, sides, -(-self.neighbours // blocks) + 1)
        enough = -(-VERIFIED_TIMES * self.neighbours // blocks)
        for a in range(0, len(queries), TILE[0]):
            for query, vector, apart in zip(queries[a:].tolist(), vectors[a:], self._apart(sides[:, a : a + TILE[0]]), strict=False):
                own = slice(np.searchsorted(self.ids, query), np.searchsorted(self.ids, query, "right"))
                apart[own] = PLANES
                least = min(enough, len(apart) - (own.stop - own.start))
                rows = np.flatnonzero(apart <= allowed)
                if len(rows) < least:
                    rows = np.flatnonzero(apart <= np.partition(apart, least - 1)[least - 1])
                rows = rows[self.ids[rows] != query]
                if len(rows) > self.neighbours:
                    # a fast product, whose last digits depend on a row's place, leaves few rows to the exact one
                    rough = self.vectors[rows] @ vector
                    rows = rows[rough >= np.partition(rough, -self.neighbours)[-self.neighbours] - 1e-9 * self.longest * np.sqrt(vector @ vector)]
                scores = (self.vectors[rows] * vector).sum(1)
                best = np.argsort(-scores, kind="stable")[: self.neighbours]
                yield np.full(len(best), query), self.ids[rows[best]], scores[best]


def _packed(size: int):
    """Ids and vectors as bytes, so many rows of a block at most in one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, block = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "block"))
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            order = np.argsort(block, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
                for part in (rows[a : a + size] for a in range(0, len(rows), size)):
                    yield pa.RecordBatch.from_pydict({"block": block[part[:1]], "ids": [ids[part].tobytes()], "vectors": [values[part].tobytes()]})
    return run


def _found(longest: float, neighbours: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, parts, waiting = None, None, [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["block"] != block:
                yield from _answers(index, waiting, blocks)
                block, index, parts, waiting = row["block"], None, [], []
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
            if not row["query"]:
                parts.append((ids, vectors))
            elif index or parts:
                if not index:
                    index, parts = HashedVectors(*_joined(parts), longest, neighbours), []
                waiting.append((ids, vectors))
                if sum(len(w[0]) for w in waiting) >= PACKED_ROWS:
                    yield from _answers(index, waiting, blocks)
                    waiting = []
        yield from _answers(index, waiting, blocks)
    return run


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    return (np.concatenate(p) for p in zip(*parts, strict=True))


def _answers(index: HashedVectors | None, waiting: list[tuple[np.ndarray, np.ndarray]], blocks: int) -> Iterator[pa.RecordBatch]:
    if waiting:
        found = list(index.nearest(*_joined(waiting), blocks))
        yield pa.RecordBatch.from_pydict({n: np.concatenate([f[k] for f in found]) for k, n in enumerate(("query_id", "vec_id", "score"))})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the rows of vectors with the largest inner products.

    Both tables hold vec_id and embedding. A row with the query's own vec_id is
    no candidate; ties go to the smaller vec_id, and rows that repeat an id and
    a vector count once. Vectors that are null, zero, hold null or non-finite
    components, or are shorter or longer than most, take no part. Every query
    block meets every block of vectors once, so memory does not grow with them.
    """
    def usable(frame: DataFrame) -> DataFrame:
        doubles = frame.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, longest, size = vectors.agg(F.count("*"), F.max(length), F.mode(F.size("embedding"), deterministic=True)).first()
    blocks = max(1, -(-count * (size or 0) // BLOCK_VALUES))
    alike = F.size("embedding") == F.lit(size or 0)
    dealt = vectors.where(alike).distinct().withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)))
    asked = queries.where(alike).distinct().withColumn("block", F.lit(0).cast("long")).sortWithinPartitions("vec_id")
    packed = "block long, ids binary, vectors binary"
    rows = dealt.mapInArrow(_packed(PACKED_ROWS), packed).withColumn("query", F.lit(False)).unionByName(
        asked.mapInArrow(_packed(PACKED_ROWS), packed).withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))), "query": F.lit(True)}))
    found = rows.repartition("block").sortWithinPartitions("block", "query", "ids").mapInArrow(_found(longest or 0.0, neighbours, blocks), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
