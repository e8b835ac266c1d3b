"""Nearest neighbours by inner product, searched over one-bit codes.

Vectors are scaled to length one and turned by a random rotation, and one bit is
kept of each component.  A code and one number, how well the code fits its
vector, estimate the inner product with any query, within an error bound that
almost always holds.  Only vectors whose bound reaches the best ones found so
far are ranked by their true inner product.  A task keeps each query's best ones
from block to block, so fewer and fewer vectors come that far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.texts import stored

BLOCK = 2_048  # vectors compared at once, on either side
QUERIES = 8_192  # queries that one pass over the vectors answers
SHARES = 8  # parts of the vectors searched side by side, if there are no more cores
SPREAD = 2.5  # standard deviations of the estimate that the bound allows for
BLOCKS = "size int, ids binary, vectors binary, codes binary, fits binary"


def rotation(size: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the turned vectors, and the cosine between each vector and its code."""
    turned = vectors @ rotation(vectors.shape[1])
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def bounds(queries: np.ndarray, codes: np.ndarray, fits: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries with coded vectors, and how far they may be off."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(size)).astype(np.float32)
    estimate = (turned @ signs.T) * (lengths / (fits * np.sqrt(size))).astype(np.float32)
    off = lengths * np.sqrt(np.maximum(0, 1 - fits**2)) / fits * (SPREAD / np.sqrt(max(1, size - 1)))
    return estimate, np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * off.astype(np.float32) + 1e-4 * np.abs(estimate)


def pack_blocks(frames: Iterator[pd.DataFrame], most: int = BLOCK) -> Iterator[pd.DataFrame]:
    """Rows (id, vector) as blocks of vectors of one size, with their codes."""
    for frame in frames:
        for size, same in frame.groupby(frame["vector"].map(len)):
            for at in range(0, len(same), most):
                part = same.iloc[at : at + most]
                vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
                codes, fits = encode(vectors)
                yield pd.DataFrame([(size, part["id"].to_numpy(np.int64).tobytes(), vectors.tobytes(), codes.tobytes(), fits.tobytes())], columns=["size", "ids", "vectors", "codes", "fits"])


class Best:
    """The ``count`` nearest vectors of each query so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> None:
        self.query_ids, self.queries, self.count = query_ids, queries, count
        self.reach = np.full(len(query_ids), -np.inf)  # score of the last of ``count``
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, fits: np.ndarray) -> None:
        lengths, count = np.linalg.norm(vectors, axis=1), self.count
        narrow, met = vectors.astype(np.float32).T, []
        for first in range(0, len(self.queries), BLOCK):
            queries, reach = self.queries[first : first + BLOCK], self.reach[first : first + BLOCK]
            estimate, off = bounds(queries, codes, fits, lengths)
            own = self.query_ids[first : first + BLOCK, None] == ids
            if new := len(ids) > count and np.isinf(reach).any():
                reach = np.maximum(reach, np.partition(np.where(own, -np.inf, estimate - off), -count, axis=1)[:, -count])
            chosen = (estimate + off >= reach[:, None]) & ~own
            # True products of the chosen ones, in single precision first; what may be among the best is ranked in double.
            rough = np.where(chosen, queries.astype(np.float32) @ narrow, -np.inf)
            if new:
                reach = np.maximum(reach, np.partition(rough, -count, axis=1)[:, -count])
            query, at = np.nonzero(rough >= (reach - 1e-5 * np.linalg.norm(queries, axis=1) * lengths.max())[:, None])
            keep = chosen[query, at]
            met.append((query[keep] + first, at[keep]))
        query, at = (np.concatenate(x) for x in zip(*met))
        # Row by row, so that equal vectors have equal scores wherever they stand.
        score = [(self.queries[query[k : k + 65_536]] * vectors[at[k : k + 65_536]]).sum(axis=1) for k in range(0, len(query), 65_536)]
        query, found, score = np.concatenate((self.query, query)), np.concatenate((self.found, ids[at])), np.concatenate((self.score, *score))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.found, self.score = (x[rank < count] for x in (query, found, score))
        last = rank == count - 1
        self.reach[query[last]] = score[last]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.query_ids[self.query], "vec_id": self.found, "score": self.score})


def search_blocks(frames: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    """The nearest vectors of each block of queries in each share; a share's blocks of vectors follow each other."""
    key, best = None, None
    for frame in frames:
        for row in frame.itertuples():
            if key != (row.number, row.share):
                if best is not None:
                    yield best.rows()
                query_ids = np.frombuffer(row.query_ids, np.int64)
                key, best = (row.number, row.share), Best(query_ids, np.frombuffer(row.queries).reshape(len(query_ids), -1), count)
            ids = np.frombuffer(row.ids, np.int64)
            best.add(ids, np.frombuffer(row.vectors).reshape(len(ids), -1), np.frombuffer(row.codes, np.uint8).reshape(len(ids), -1), np.frombuffer(row.fits))
    if best is not None:
        yield best.rows()


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each row of ``queries``: query_id, rank, vec_id, score.

    Nearest come first, ties go to the smaller id, and a row with the query's own
    id is left out.  Null ids and vectors that are null, empty, zero, or hold a
    null or non-finite component take no part; vectors of different sizes don't
    compare.  Vectors are dealt into shares, and every share is read once for each
    ``QUERIES`` queries.
    """
    values = F.col("vector")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = "id is not null and size(vector) > 0"
    sound = lambda table: table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable).where(finite & F.exists(values, lambda x: x != 0))
    shares = max(SHARES, vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = sound(vectors).mapInPandas(pack_blocks, BLOCKS).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    asked = sound(queries)
    asked = asked.repartition(max(1, -(-asked.count() // QUERIES))).mapInPandas(lambda frames: pack_blocks(frames, QUERIES), BLOCKS)
    asked = stored(asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "query-blocks")
    numbered = stored(asked.withColumn("number", F.monotonically_increasing_id()), "numbered-queries")
    # A list of block numbers, one for thousands of queries, sends each block of vectors to every block of queries.
    numbers = numbered.groupBy("size").agg(F.collect_list("number").alias("numbers"))
    sent = blocks.join(F.broadcast(numbers), "size").withColumn("number", F.explode("numbers")).drop("numbers", "size")
    shared = numbered.drop("size").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<long>")))
    # Merging brings all blocks of a share and number together, one after the other.
    met = sent.join(shared.hint("merge"), ["number", "share"])
    found = met.mapInPandas(lambda frames: search_blocks(frames, count), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
