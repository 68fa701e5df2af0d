"""Exact top-k search by inner product with MaxScore.

Vectors become whole numbers; a dimension is a term, and its values over the
vectors of a shard are the term's postings.  For each query, the terms that
could not lift any vector over the query's threshold on their own are
non-essential.  The essential postings are traversed for all vectors; the
others are probed, strongest first, only for vectors that can still reach the
threshold, which is the k-th best score so far.  The shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm.vectors import usable
from vicinity.session import cut_lineage, ship_package

BEST = 20
SCALE = 64
#: Vectors of a shard and queries of a block: what one task holds.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
#: Vectors traversed between two looks at the threshold.
STRIDE = 2_048
#: While more pairs than this share are competitive, terms are read for all vectors.
FEW_COMPETITIVE = 0.02


def _numbers(values: np.ndarray) -> np.ndarray:
    """Doubles where all sums of products are exact in them, else 64-bit integers."""
    top = float(np.abs(values).max(initial=0))
    exact = top * top * max(1, values.shape[1]) < 2**52
    return values.astype(np.float64 if exact else np.int64)


class Postings:
    """The postings of some vectors, a row for each term, with their score bounds."""

    def __init__(self, values: np.ndarray) -> None:
        self.by_term = np.ascontiguousarray(values.T)
        self._low, self._high = self.by_term.min(axis=1), self.by_term.max(axis=1)

    def candidates(
        self, queries: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of all pairs that reach the query's threshold."""
        ends = np.stack([queries * self._low, queries * self._high])
        least, most = ends.min(axis=0), ends.max(axis=0)
        order = np.argsort(most - least, axis=1, kind="stable")
        # A vector that stands out in the weakest terms only scores the least
        # contributions plus those terms' spread.  As long as that stays under the
        # threshold, the terms are non-essential.
        spread = np.take_along_axis(most - least, order, axis=1)
        alone = least.sum(axis=1, keepdims=True) + np.cumsum(spread, axis=1)
        unread = (alone < threshold[:, None]).sum(axis=1)
        # What the weakest n terms can add at most.
        added = np.cumsum(np.take_along_axis(most, order, axis=1), axis=1)
        added = np.concatenate([np.zeros_like(added[:, :1]), added], axis=1)

        every, place = np.arange(len(queries)), np.arange(queries.shape[1])
        score = np.zeros((len(queries), self.by_term.shape[1]), self.by_term.dtype)
        until = np.full(len(queries), queries.shape[1])
        while True:
            # Traverse the postings from the strongest unread term down to ``unread``.
            now = np.zeros(queries.shape, bool)
            read = (place >= unread[:, None]) & (place < until[:, None])
            np.put_along_axis(now, order, read, axis=1)
            score += np.where(now, queries, 0) @ self.by_term
            competitive = score >= (threshold - added[every, unread])[:, None]
            if not unread.any() or competitive.mean() < FEW_COMPETITIVE:
                break
            until, unread = unread, unread // 4
        query, vector = np.nonzero(competitive)
        score = score[query, vector]
        for _ in range(int(unread.max(initial=0))):
            # Few are left: probe them one by one.
            unread = np.maximum(unread - 1, -1)
            term = order[query, unread[query]]
            probed = queries[query, term] * self.by_term[term, vector]
            score = score + np.where(unread[query] >= 0, probed, 0)
            keep = score >= (threshold - added[every, np.maximum(unread, 0)])[query]
            query, vector, score = query[keep], vector[keep], score[keep]
        return query, vector, score


def best_of_shard(
    query_rows: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
    best: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position of the query, vector id, score) of each query's best in one shard.

    A query's own row is left out.
    """
    threshold = np.full(len(queries), -np.inf)
    kept = (np.empty(0, np.int64),) * 2 + (np.empty(0, queries.dtype),)
    for at in range(0, len(ids), STRIDE):
        part = Postings(values[at : at + STRIDE])
        query, vector, score = part.candidates(queries, threshold)
        vector = vector + at
        other = rows[vector] != query_rows[query]
        found = (query[other], ids[vector[other]], score[other])
        query, vector, score = (np.concatenate(x) for x in zip(kept, found, strict=True))
        order = np.lexsort([vector, -score, query])
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == best - 1
        # Rounding must not lift the threshold over a tie.
        threshold[query[last]] = np.nextafter(score[last].astype(np.float64), -np.inf)
        top = rank < best
        kept = query[top], vector[top], score[top]
    return kept[0], kept[1], kept[2].astype(np.int64)


def _gather(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    return pd.DataFrame(
        {
            "length": [key[0]],
            "part": [key[1]],
            "rows": [rows["row"].to_numpy("<i8").tobytes()],
            "ids": [rows["vec_id"].to_numpy("<i8").tobytes()],
            "terms": [b"".join(np.asarray(v, np.int64).tobytes() for v in rows["terms"])],
        }
    )


def _parts(vectors: DataFrame, parts: str) -> DataFrame:
    """Vectors of each length gathered into as many parts as the column ``parts`` says."""
    part = F.pmod(F.xxhash64("row"), F.col(parts)).alias("part")
    return (
        vectors.select("length", part, "row", "vec_id", "terms")
        .groupBy("length", "part")
        .applyInPandas(_gather, "length int, part long, rows binary, ids binary, terms binary")
    )


def search(embeddings: DataFrame, is_query: Column, best: int = BEST) -> DataFrame:
    """The ``best`` highest inner products of each query among all other rows.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id.  Components count as ``floor(SCALE * x)``.  Only vectors of one
    length have an inner product, so each length is searched by itself.  Vectors
    that are null, empty or hold null or non-finite components take no part, nor
    do rows without an id.  Of rows that repeat an id each is a candidate and,
    where asked for, a query with its own ranks; only its own row is left out.
    """
    ship_package(embeddings.sparkSession)
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(SCALE))))
    vectors = cut_lineage(
        embeddings.where(F.col("vec_id").isNotNull() & usable()).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.size("embedding").alias("length"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
            terms.alias("terms"),
        )
    )
    sizes = vectors.groupBy("length").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(SHARD_VECTORS)).alias("shards"),
        F.ceil(F.count_if("asked") / F.lit(BLOCK_QUERIES)).alias("blocks"),
    )
    # n different lengths take n * n / 2 components, so there are few even in a large table.
    sized = vectors.join(F.broadcast(sizes), "length")
    queries = (
        _parts(sized.where("asked"), "blocks")
        .join(F.broadcast(sizes), "length")
        .select(
            "length",
            F.col("rows").alias("query_rows"),
            F.col("ids").alias("query_ids"),
            F.col("terms").alias("queries"),
            F.explode(F.expr("sequence(0L, shards - 1L)")).alias("part"),
        )
    )
    met = _parts(sized, "shards").join(queries, ["length", "part"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for met in batch.itertuples():
                numbers = (met.rows, met.ids, met.query_rows, met.query_ids)
                rows, ids, query_rows, query_ids = (np.frombuffer(x, "<i8") for x in numbers)
                both = np.frombuffer(met.terms + met.queries, "<i8").reshape(-1, met.length)
                both = _numbers(both)
                query, vector, score = best_of_shard(
                    query_rows, both[len(ids) :], rows, ids, both[: len(ids)], best
                )
                yield pd.DataFrame(
                    {
                        "query_row": query_rows[query],
                        "query_id": query_ids[query],
                        "vec_id": vector,
                        "score": score,
                    }
                )

    merged = met.mapInPandas(run, "query_row long, query_id long, vec_id long, score long")
    return merged.selectExpr(
        "query_id",
        "row_number() OVER (PARTITION BY query_row ORDER BY score DESC, vec_id) AS rank",
        "vec_id",
        "score",
    ).where(F.col("rank") <= best)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Search all ``embeddings`` for every vector whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return search(embeddings, F.col("vec_id") % 20 == 0)
