"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection.  Vectors close to a split go to both sides, so close pairs seldom
part, and several trees make up for those that do.  Within each leaf all
vectors are compared exactly; links found in several leaves count once.

Only totals leave a leaf: for each vector its number of links and one member
of its group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm.graph import components
from vicinity.llm.vectors import usable
from vicinity.session import cut_lineage, ship_package

COSINE = 0.95
TREES = 4
LEAF_VECTORS = 512
#: Share of a projection's spread within which vectors go to both sides.  A
#: pair at the threshold then parts in a tree of seven levels with probability
#: 8 %, and in all four trees with probability 5e-5.
SPILL = 0.2
#: Split points are medians of about this many vectors; every vector is indexed.
FIT_VECTORS = 20_000
#: A node with fewer fitted vectors is not split further.
LEAST_FITTED = 32
#: Vectors compared at a time; larger leaves are cut into blocks of this size,
#: and every two blocks meet in a task.
BLOCK_VECTORS = 2048


class Tree:
    """One random-projection tree, as arrays of splits in breadth-first order."""

    def __init__(self, fitted: np.ndarray, levels: int, seed: int, first_leaf: int) -> None:
        random = np.random.default_rng(seed)
        self._splits: list[tuple[np.ndarray, float, int, int]] = []
        self.leaves = 0
        self._first_leaf = first_leaf
        self._margin = SPILL / np.sqrt(max(1, fitted.shape[1]))
        self._root = self._grow(fitted, levels, random)

    def _grow(self, fitted: np.ndarray, levels: int, random: np.random.Generator) -> int:
        """Add the splits under a node; leaves are numbered from -1 downwards."""
        if levels <= 0 or len(fitted) < 2 * LEAST_FITTED:
            self.leaves += 1
            return -self.leaves
        direction = random.standard_normal(fitted.shape[1])
        direction /= np.linalg.norm(direction)
        along = fitted @ direction
        middle = float(np.median(along))
        at = len(self._splits)
        self._splits.append((direction, middle, 0, 0))
        low = self._grow(fitted[along < middle], levels - 1, random)
        high = self._grow(fitted[along >= middle], levels - 1, random)
        self._splits[at] = (direction, middle, low, high)
        return at

    def place(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that vectors fall into, with their positions."""
        waiting = [(self._root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                yield self._first_leaf - node - 1, rows
            elif len(rows):
                direction, middle, low, high = self._splits[node]
                along = vectors[rows] @ direction - middle
                waiting.append((low, rows[along < self._margin]))
                waiting.append((high, rows[along >= -self._margin]))


def grow_forest(fitted: np.ndarray, total: int) -> list[Tree]:
    """Trees deep enough for leaves of about ``LEAF_VECTORS`` of ``total`` vectors."""
    levels = max(0, int(np.ceil(np.log2(max(1, total / LEAF_VECTORS)))))
    trees: list[Tree] = []
    for seed in range(TREES if levels else 1):
        trees.append(Tree(fitted, levels, seed, sum(t.leaves for t in trees)))
    return trees


def _unpack(vectors: pd.Series, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(-1, length)


def count_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links within one leaf, or between two blocks of one.

    ``members`` has key, weight, vector, length, block, and ``leaves``, all leaves
    of a vector in order.  A link counts in the first leaf that its ends share.
    Returns key, links (the weight of all linked vectors) and hub, the smallest
    key of the group that the links form here.
    """
    leaf = members["leaf"].iat[0]
    between = members["low"].iat[0] != members["high"].iat[0]
    vectors = _unpack(members["vector"], members["length"].iat[0])
    block = members["block"].to_numpy()

    near = vectors @ vectors.T >= COSINE
    np.fill_diagonal(near, False)
    if between:
        near &= block[:, None] != block[None, :]
    some = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(some, some)]
    # Pairs that share an earlier leaf were counted there.
    earlier = [x[x < leaf] for x in members["leaves"].iloc[some]]
    known, at = np.unique(np.concatenate([*earlier, np.empty(0, int)]), return_inverse=True)
    inside = np.zeros((len(some), len(known)), np.float32)
    inside[np.repeat(np.arange(len(some)), [len(x) for x in earlier]), at] = 1
    near &= inside @ inside.T == 0

    keys = members["key"].to_numpy()[some]
    links = near @ members["weight"].to_numpy(np.float64)[some]
    hub = keys.copy()
    left = links > 0
    while left.any():
        group = np.zeros(len(some), bool)
        edge = group.copy()
        edge[np.argmax(left)] = True
        while edge.any():
            group |= edge
            edge = near[edge].any(axis=0) & ~group
        hub[group] = keys[group].min()
        left &= ~group
    linked = links > 0
    return pd.DataFrame(
        {"key": keys[linked], "links": links[linked].astype(np.int64), "hub": hub[linked]}
    )


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """Groups of vectors with a cosine of ``COSINE`` or more.

    Returns a row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable over links, its own included)
    and kept (whether that is its own).  Vectors that are null, empty, zero or
    that hold null or non-finite components link with nothing, vectors of
    different lengths not with each other.  Equal vectors are compared once
    and count as often as they occur.
    """
    ship_package(embeddings.sparkSession)

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed: list[bytes | None] = []
            for vector in batch["embedding"]:
                unit = None
                if vector is not None:
                    vector = np.asarray(vector, np.float64)
                    if top := np.abs(vector).max(initial=0.0):
                        vector = vector / top  # squares of very small or large numbers are lost
                        unit = (vector / np.sqrt(vector @ vector)).tobytes()
                packed.append(unit)
            yield pd.DataFrame({"vec_id": batch["vec_id"].array, "vector": packed})

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    rows = cut_lineage(
        embeddings.select("vec_id", F.when(usable(), F.col("embedding")).alias("embedding"))
        .mapInPandas(scale, f"vec_id {kind}, vector binary")
        .withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    )
    distinct = cut_lineage(
        rows.where("vector IS NOT NULL")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))
        .withColumn("length", (F.octet_length("vector") / 8).cast("int"))
    )

    total = distinct.count()
    share = min(1.0, FIT_VECTORS / max(1, total))
    fitted = distinct.select("length", "vector").sample(share, 1).toArrow().to_pandas()
    forests = {
        length: grow_forest(_unpack(part["vector"], length), round(len(part) / share))
        for length, part in fitted.groupby("length")
    }

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                vectors = _unpack(part["vector"], length)
                # A length so rare that none was fitted has a single leaf.
                forest = forests.get(length) or grow_forest(vectors[:0], 0)
                found = [(leaf, rows) for tree in forest for leaf, rows in tree.place(vectors)]
                leaf = np.concatenate([np.full(len(rows), leaf) for leaf, rows in found])
                row = np.concatenate([rows for _, rows in found])
                order = np.lexsort([leaf, row])
                starts = np.searchsorted(row[order], np.arange(1, len(part)))
                yield part.assign(leaves=np.split(leaf[order], starts))

    placed = cut_lineage(
        distinct.mapInPandas(
            place, "key long, weight long, vector binary, length int, leaves array<long>"
        )
    )
    in_leaf = placed.withColumn("leaf", F.explode("leaves"))
    blocks = in_leaf.groupBy("length", "leaf").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_VECTORS)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = (
        # As many rows as the fitted trees have leaves, and one for each rare length.
        in_leaf.join(F.broadcast(blocks), ["length", "leaf"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    found = cut_lineage(
        dealt.groupBy("length", "leaf", "low", "high").applyInPandas(
            count_links, "key long, links long, hub long"
        )
    )

    groups = components(found.select(F.col("key").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (
        distinct.select("key", "weight")
        .join(links, "key", "left")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "key").alias("_group"),
        )
    )
    grouped = rows.select("vec_id", "key").join(classes, "key", "left")
    first = (
        grouped.where("_group IS NOT NULL").groupBy("_group").agg(F.min("vec_id").alias("_first"))
    )
    component = F.when(F.col("_group").isNull(), F.col("vec_id")).otherwise(F.col("_first"))
    return grouped.join(first, "_group", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
