"""Sharding by a hierarchical weighted hash tree.

Storage is described as a tree: regions hold racks, racks hold shards, and
every node weighs as much as the shards below it.  A key descends the tree; at
each level every child draws ``-ln(u) / weight`` with ``u`` a hash of the key
and the child's name, and the smallest draw wins.  The draw of a child depends
on its own weight only, so raising a weight can only pull keys *into* that
subtree and lowering it can only push keys out: other subtrees keep what they
have.  New capacity joins as a region of its own, so it takes keys only into
itself.

Everything is a column expression; a row's shard needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.session import cut_lineage

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  ``shard`` is set on leaves only."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def shard_leaf(shard: int, weight: float = 1.0) -> Node:
    return Node(f"shard-{shard}", weight, shard=shard)


def group(name: str, children: list[Node]) -> Node:
    """A node that weighs as much as its children together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def even_tree(
    shards: int, per_rack: int = SHARDS_PER_RACK, racks_per_region: int = RACKS_PER_REGION
) -> Node:
    """A tree of equally heavy shards, filled rack by rack and region by region."""
    leaves = [shard_leaf(i) for i in range(shards)]
    racks = [
        group(f"rack-{i // per_rack}", leaves[i : i + per_rack]) for i in range(0, shards, per_rack)
    ]
    regions = [
        group(f"region-{i // racks_per_region}", racks[i : i + racks_per_region])
        for i in range(0, len(racks), racks_per_region)
    ]
    return group("root", regions)


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a rack and region of its own."""
    leaf = shard_leaf(shard, weight)
    region = group(f"region-of-{leaf.name}", [group(f"rack-of-{leaf.name}", [leaf])])
    return group(tree.name, [*tree.children, region])


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in
    proportion to the weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(node.weight)


def place(key: Column, tree: Node) -> Column:
    """The shard that ``key`` descends to.  A null key is a key like any other.

    Nodes of no weight take nothing; with all weights zero the shard is null.
    """
    if tree.shard is not None:
        return F.lit(tree.shard)
    live = [c for c in tree.children if c.weight > 0]
    if not live:
        return F.lit(None).cast("int")
    if len(live) == 1:
        return place(key, live[0])
    draws = [_draw(key, c) for c in live]
    lowest = F.least(*draws)
    chosen = place(key, live[-1])
    for child, draw in reversed(list(zip(live[:-1], draws[:-1], strict=True))):
        chosen = F.when(draw == lowest, place(key, child)).otherwise(chosen)
    return chosen


def number_within(df: DataFrame, group_col: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are numbered inside their (group, input partition) and shifted by
    what earlier partitions hold of the group, so no task sees a whole group.
    The input is written once first: its partitions must not change between
    the two readings.
    """
    part, at, start = "_part", "_at", "_start"
    fixed = cut_lineage(
        df.withColumn(at, F.monotonically_increasing_id()).withColumn(
            part, F.shiftright(F.col(at), 33)
        )
    )
    counts = fixed.groupBy(group_col, part).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.selectExpr(
        f"`{group_col}` AS _group",
        f"{part} AS _from",
        f"sum(_n) OVER (PARTITION BY `{group_col}` ORDER BY {part}) - _n AS {start}",
    )
    numbered = fixed.selectExpr(
        "*", f"row_number() OVER (PARTITION BY `{group_col}`, {part} ORDER BY {at}) - 1 AS _row"
    )
    return (
        numbered.join(
            starts, F.col(group_col).eqNullSafe(F.col("_group")) & (F.col(part) == F.col("_from"))
        )
        .withColumn(out, F.col(start) + F.col("_row"))
        .drop(part, at, start, "_row", "_group", "_from")
    )


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document.

    The key is ``doc_id``: rows that share an id (or have none) share a shard,
    each with its own slot.  A null text counts as empty.  Columns: doc_id,
    size (UTF-8 bytes plus 1), text_crc32, law, shard, slot, and grown_shard,
    the shard the row would have with one more shard.  Other input columns are
    not read.  An empty table gives an empty result.
    """
    tree = even_tree(shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    placed = documents.select(
        key,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(key, tree).alias("shard"),
        place(key, with_new_region(tree, shards)).alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard, slot and future shard of every row of ``documents``."""
    return shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
