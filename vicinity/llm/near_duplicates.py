"""Near-duplicate documents by circulant MinHash.

A document is the set of its five-word shingles.  Circulant MinHash draws all
coordinates of a signature from two permutations: the first scatters the
shingles over a fixed universe, the second is read at positions shifted
circularly by one for each further coordinate.  Coordinates form bands;
documents that agree on a whole band meet in a bucket.

Buckets only decide which documents are worth comparing.  Documents connected
through buckets form a cluster, and within clusters links are confirmed on the
full sets, by an inverted index over the rarest shingles of each set.  Of the
confirmed links a spanning forest is kept, so large groups of copies never
become lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm.graph import components
from vicinity.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
#: Link documents whose sets overlap by at least this percentage of their union,
#: unless told otherwise.
OVERLAP_PERCENT = 85

#: There are as many bands as it takes for two documents at the threshold to share
#: none with this probability: 40 at 85 %, 70 at 80 %.
MISSED = 3e-6
BAND_ROWS = 8
UNIVERSE_BITS = 20

#: Members of a cluster that are compared in one task; larger clusters are cut
#: into blocks, and every two blocks meet in a task.
BLOCK_MEMBERS = 1024

_SEED = np.random.default_rng(20240229)
_BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_SEED.integers(1, 1 << 62)) * 2 + 1
_PLACE_VALUES = _SEED.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_ROW_VALUES = _SEED.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up, self.down


_POWERS = _Powers()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A-Z count as lower case and words end at ASCII white space.  Fewer words
    than a shingle holds make one shingle together; no words make none.
    """
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _POWERS.upto(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    words = (sums[ends] - sums[starts]) * down[starts]
    words = _mix(words + (ends - starts).astype(np.uint64))
    width = min(SHINGLE_WORDS, len(words))
    whole = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        whole += words[place : place + len(whole)] * _PLACE_VALUES[place]
    return np.unique(_mix(whole))


def bands_for(percent: int) -> int:
    """How many bands find documents that overlap by ``percent``."""
    agree = min(percent / 100, 0.99) ** BAND_ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree))


class CirculantMinHash:
    """Signatures whose coordinates are circular shifts of one permutation."""

    def __init__(self, coordinates: int, bits: int = UNIVERSE_BITS) -> None:
        order = np.random.default_rng(7).permutation(1 << bits).astype(np.uint32)
        wrapped = np.concatenate([order, order[: coordinates - 1]])
        self._shifted = np.lib.stride_tricks.sliding_window_view(wrapped, coordinates)
        self._drop = np.uint64(64 - bits)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Coordinate k is the lowest value at (position + k), over all shingles."""
        # The hashes are well mixed: their leading bits are the first permutation.
        positions = (hashes >> self._drop).astype(np.int64)
        lowest = self._shifted[positions[0]].copy()
        for at in range(0, len(positions), 256):
            part = self._shifted[positions[at : at + 256]].min(axis=0)
            np.minimum(lowest, part, out=lowest)
        return lowest


def bands(signature: np.ndarray) -> np.ndarray:
    """One bucket number for each band of a signature."""
    rows = signature.reshape(-1, BAND_ROWS).astype(np.uint64)
    own = _mix(np.arange(1, len(rows) + 1, dtype=np.uint64))
    return _mix((rows * _ROW_VALUES).sum(axis=1, dtype=np.uint64) + own).view(np.int64)


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def spanning_links(
    keys: list[int], sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links that connect all sets which overlap by ``percent`` or more, directly or in steps.

    Exact: two sets that overlap enough share one of their rarest shingles, so
    every such pair is either compared or already connected.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    keys, sets = [keys[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    shared = np.sort(counts) > 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ranked = [np.sort(rank[tokens[bounds[i] : bounds[i + 1]]]) for i in range(len(sets))]
    group = np.arange(len(sets))
    mark = np.zeros(len(counts), bool)
    holders: dict[int, list[int]] = {}
    links = []
    for i, own in enumerate(ranked):
        least = -(-percent * len(own) // 100)
        prefix = own[: len(own) - least + 1]
        prefix = prefix[shared[prefix]].tolist()
        near = {j for t in prefix for j in holders.get(t, ())}
        near = np.fromiter(near, np.int64, len(near))
        near = near[(sizes[near] >= least)]
        mark[own] = True
        step = 1
        # Whoever is connected by now needs no comparison, so start with few.
        while len(near := near[group[near] != group[i]]):
            now, near = near[:step], near[step:]
            parts = [ranked[j] for j in now]
            at = np.concatenate([[0], np.cumsum(sizes[now])[:-1]])
            both = np.add.reduceat(mark[np.concatenate(parts)].astype(np.int64), at)
            for j in now[100 * both >= percent * (sizes[i] + sizes[now] - both)].tolist():
                if group[j] != group[i]:
                    links.append((keys[i], keys[j]))
                    group[group == group[j]] = group[i]
            step *= 4
        mark[own] = False
        for t in prefix:
            holders.setdefault(t, []).append(i)
    return links


def sign_documents(documents: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, the key of the set and its buckets (both null for empty sets)."""
    coordinates = bands_for(percent) * BAND_ROWS
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        minhash = CirculantMinHash(coordinates)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                if len(found):
                    rows.append((len(found), set_key(found), bands(minhash.signature(found))))
                else:
                    rows.append((0, None, None))
            sizes, keys, buckets = zip(*rows, strict=True) if rows else ((), (), ())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "n_shingles": sizes,
                    "set_key": pd.array(keys, "Int64"),  # a float would round them
                    "buckets": buckets,
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_shingles long, set_key long, buckets array<long>"
    )


def bucket_links(signed: DataFrame) -> DataFrame:
    """Links from the members of each bucket to its smallest member."""
    members = signed.select("set_key", F.explode("buckets").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("set_key").alias("hub"), F.max("set_key").alias("_last"))
        .where("hub <> _last")
        .drop("_last")
    )
    return members.join(hubs, "bucket").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))


def confirm_links(
    documents: DataFrame, signed: DataFrame, clusters: DataFrame, percent: int
) -> DataFrame:
    """Confirmed links between set keys of the same cluster, as columns a and b.

    Each set is read from one document that has it.
    """
    members = clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))
    one_each = (
        signed.select("doc_id", "set_key")
        .join(members, "set_key")
        .groupBy("cluster", "set_key")
        .agg(F.min("doc_id").alias("_doc"))
    )
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_MEMBERS)).cast("int").alias("blocks")
    )
    wanted = one_each.join(sizes, "cluster")
    texts = documents.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("_doc"))
    )

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text) for text in batch["text"]]
            # Rows that share an id can differ in text.
            own = [len(s) > 0 and set_key(s) == k for s, k in zip(found, batch["set_key"], strict=True)]
            batch["shingles"] = [s.tobytes() for s in found]
            yield batch.loc[own, ["cluster", "set_key", "blocks", "shingles"]]

    sets = texts.select("text", "cluster", "set_key", "blocks").mapInPandas(
        read_sets, "cluster long, set_key long, blocks int, shingles binary"
    )
    # A member of block k goes to every pair of blocks that k is part of.
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = sets.withColumn("block", block).select("*", others).select(
        "cluster",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "set_key",
        "shingles",
    )

    def compare(members: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates("set_key")
        sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
        links = spanning_links(members["set_key"].tolist(), sets, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def group_documents(documents: DataFrame, percent: int = OVERLAP_PERCENT) -> DataFrame:
    """Groups of near-duplicate documents, linked from an overlap of ``percent`` on.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, its own included) and kept (whether that is
    the row's own id).  Null and empty texts link with nothing.  Rows that
    repeat an id are each judged by their own text.  Rows without an id link
    like others; one whose group has no id at all has a null component and is
    kept.
    """
    signed = cut_lineage(sign_documents(documents, percent))
    clusters = cut_lineage(components(bucket_links(signed)))
    confirmed = components(confirm_links(documents, signed, clusters, percent))
    grouped = signed.drop("buckets").join(
        confirmed.select(F.col("node").alias("set_key"), "component"), "set_key", "left"
    )
    grouped = grouped.withColumn("_group", F.coalesce("component", "set_key"))
    first = (
        grouped.where("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    )
    component = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_first"))
    return grouped.join(first, "_group", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_duplicates(documents: DataFrame, percent: int = OVERLAP_PERCENT) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    It is the one with the smallest doc_id.  Of rows that repeat an id, those
    with different texts stay apart and one of each text stays.
    """
    groups = cut_lineage(group_documents(documents, percent).select("doc_id", "kept"))
    ids = groups.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_kept")
    )
    chosen = ids.where("_kept").select(F.col("doc_id").alias("_id"), "_rows")
    kept = documents.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    repeated = kept.where("_rows > 1").drop("_rows").dropDuplicates(["doc_id", "text"])
    return kept.where("_rows = 1").drop("_rows").unionByName(repeated)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return group_documents(spark.read.parquet(f"{tables}/documents.parquet"))
