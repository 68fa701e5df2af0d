"""A Merkle manifest of a document table, with a proof for every row.

Each row is a leaf.  The leaves of a group, in order, are joined into nodes of
``FAN_OUT`` until one is left, the group's subroot; the subroots are joined the
same way into the root.  A leaf, the digests beside its path and the root prove
that a row belongs to the table as it was.

The nodes are stored by content: every record leads from a digest to the digests
of its children.  Records of a few levels under one node share a page, so a
descent reads one page for several levels.  Proofs come from descents: requests
start at the root and follow the digits of the leaf's rank down, collecting the
children they pass by.  All requests of a page travel as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity.session import cut_lineage, ship_package

#: Children of a node.
FAN_OUT = 2
#: Levels of nodes whose records share a page, and the leaves or pages under it.
PAGE_LEVELS = 6
PAGE_NODES = FAN_OUT**PAGE_LEVELS

_RECORDS = "records array<struct<digest: string, children: array<string>>>"
#: One level of a proof: the digests beside the path, and how many of them stand left of it.
_PATH = "array<struct<place: int, others: array<string>>>"


class Manifest(NamedTuple):
    """``root`` is null for an empty table.

    ``leaves`` holds the input rows with tree (the place of the group among all),
    levels (the height of that tree) and rank.  ``groups`` has tree, the group's
    value, size, levels and subroot.  ``pages`` and ``top_pages`` hold the records
    below and above the subroots.
    """

    root: str | None
    leaves: DataFrame
    groups: DataFrame
    pages: DataFrame
    top_pages: DataFrame


def digest(*fields: Column) -> Column:
    """SHA-256 of some values: each ``-`` if null, else its length in UTF-8 bytes, ``:`` and itself."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined_digest(digests: list[str]) -> str:
    """The digest of a node with these children."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def count_levels(size: str) -> Column:
    """How many levels of nodes lie above so many leaves: the powers of the fan-out below it."""
    powers = [FAN_OUT**k for k in range(63) if FAN_OUT**k < 2**63]
    return F.size(F.filter(F.array(*map(F.lit, powers)), lambda p: p < F.col(size)))


def spread_in_order(rows: DataFrame, by: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows sorted over partitions, and what to add to ``_at`` for the position in each group.

    Rows are dealt by range, so a group of any size lies in several partitions.
    The second table has a row for each group and partition: ``_part``,
    ``_rows`` and ``_shift``.
    """
    # Equal rows are told apart by place, or all of them would fall into one range.
    fixed = cut_lineage(rows.withColumn("_place", F.monotonically_increasing_id()))
    keys = [*by, *order, "_place"]
    dealt = fixed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_place")
    ordered = cut_lineage(dealt.withColumn("_at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    shares = ordered.groupBy(*by, "_part").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    so_far = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_part"))
    shares = shares.withColumn("_shift", so_far - F.col("_rows") - F.col("_first")).drop("_first")
    return ordered, cut_lineage(shares)


def rank_leaves(leaves: DataFrame, group: str, order: str) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with tree, levels and rank, and the groups they are in.

    Groups and leaves ascend by value, null first; rows that repeat an order
    value ascend by leaf.
    """
    ordered, shares = spread_in_order(leaves, [group], [order, "leaf"])
    sizes = shares.groupBy(group).agg(F.sum("_rows").alias("size"))
    groups, starts = spread_in_order(sizes, [], [group])
    groups = cut_lineage(
        groups.join(starts, "_part").select(
            (F.col("_at") + F.col("_shift")).alias("tree"),
            F.col(group).alias("_group"),
            "size",
            count_levels("size").alias("levels"),
        )
    )
    # Met by group and partition, so no task gets all rows of a large group.
    shares = shares.join(groups, F.col(group).eqNullSafe(F.col("_group"))).select(
        "_group", F.col("_part").alias("_from"), "_shift", "tree", "levels"
    )
    own = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_from"))
    ranked = ordered.join(shares, own).select(
        *leaves.columns, "tree", "levels", (F.col("_at") + F.col("_shift")).alias("rank")
    )
    return cut_lineage(ranked), groups.withColumnRenamed("_group", group)


def _join_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the nodes of each page, up to its height, into one; keep the records."""
    for batch in batches:
        tops, found = [], []
        for nodes, height in zip(batch["nodes"], batch["height"], strict=True):
            row, records = [n["digest"] for n in nodes], {}
            for _ in range(height):
                runs = [row[i : i + FAN_OUT] for i in range(0, len(row), FAN_OUT)]
                row = [joined_digest(run) for run in runs]
                records.update(zip(row, runs, strict=True))
            tops.append(row[0])
            found.append([{"digest": d, "children": c} for d, c in records.items()])
        yield batch[["tree", "levels", "rank"]].assign(digest=tops, records=found)


def build_trees(nodes: DataFrame, most_levels: int) -> tuple[DataFrame, DataFrame]:
    """Join nodes until one is left of each tree: the tops, and the pages of records.

    ``nodes`` has tree, levels (the height of the tree), rank and digest.  Tops
    have tree, levels and digest; pages have digest, records and ``low``, the
    level they stand on.
    """
    tops, pages = [], []
    for low in range(0, max(most_levels, 1), PAGE_LEVELS):
        grouped = nodes.groupBy(
            "tree", "levels", F.floor(F.col("rank") / PAGE_NODES).alias("rank")
        ).agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        height = F.least(F.col("levels") - low, F.lit(PAGE_LEVELS)).alias("height")
        built = cut_lineage(
            grouped.select("*", height).mapInPandas(
                _join_pages, f"tree long, levels int, rank long, digest string, {_RECORDS}"
            )
        )
        pages.append(built.select(F.lit(low).alias("low"), "digest", "records"))
        done = F.col("levels") <= low + PAGE_LEVELS
        tops.append(built.where(done).select("tree", "levels", "digest"))
        nodes = built.where(~done).drop("records")
    return reduce(DataFrame.unionByName, tops), reduce(DataFrame.unionByName, pages)


def build_manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id") -> Manifest:
    """The manifest of a table with ``leaf``, a digest, and the columns named.

    Other columns ride along; tree, levels and rank must not be among them.  All
    rows count, repeated ones too.  An empty table has no root.
    """
    ship_package(leaves.sparkSession)
    ranked, groups = rank_leaves(leaves, group, order)
    tallest = groups.agg(F.max("levels")).first()[0]
    nodes = ranked.select("tree", "levels", "rank", F.col("leaf").alias("digest"))
    subroots, pages = build_trees(nodes, tallest or 0)
    subroots = cut_lineage(subroots)
    total = subroots.agg(F.count(F.lit(1)).alias("n")).select(count_levels("n")).first()[0]
    top = subroots.select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(total).alias("levels"),
        F.col("tree").alias("rank"),
        "digest",
    )
    tops, top_pages = build_trees(top, total)
    root = tops.first()
    groups = groups.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return Manifest(root and root["digest"], ranked, groups, pages, top_pages)


def _descend(tops: pd.Series, records: pd.Series, ranks: pd.Series) -> pd.Series:
    """Follow the digits of each rank from the top of a page down."""
    found = []
    for top, page, wanted in zip(tops, records, ranks, strict=True):
        children = {r["digest"]: list(r["children"]) for r in page}
        height, node = 0, top
        while node in children:
            height, node = height + 1, children[node][0]
        ends = []
        for rank in wanted:
            node, passed = top, []
            for level in reversed(range(height)):
                run, place = children[node], int(rank) // FAN_OUT**level % FAN_OUT
                passed.append({"place": place, "others": run[:place] + run[place + 1 :]})
                node = run[place]
            ends.append({"digest": node, "path": passed[::-1]})
        found.append(ends)
    return pd.Series(found, dtype=object)


def _descend_trees(starts: DataFrame, pages: DataFrame, most_levels: int, requests: DataFrame) -> DataFrame:
    """From the tops of trees to the leaves requested.

    ``starts`` has tree, levels, digest, subroot and above, the path over the
    top.  ``requests`` has tree, rank and request, which is handed through.
    """
    descend = F.pandas_udf(_descend, f"array<struct<digest: string, path: {_PATH}>>")
    found = None
    for low in reversed(range(0, max(most_levels, 1), PAGE_LEVELS)):
        # Trees whose highest page stands on this level join in.
        height = F.greatest("levels", F.lit(1))
        begin = starts.where((height > low) & (height <= low + PAGE_LEVELS)).select(
            "tree", F.lit(0).cast("long").alias("rank"), "digest", "subroot", "above"
        )
        found = begin if found is None else found.drop("request").unionByName(begin)
        asked = requests
        if low:
            rank = F.floor(F.col("rank") / FAN_OUT**low).alias("rank")
            asked = requests.select("tree", rank).distinct().withColumn("request", F.lit(0))
        asked = asked.groupBy("tree", F.floor(F.col("rank") / PAGE_NODES).alias("rank")).agg(
            F.collect_list(F.struct("rank", "request")).alias("asked")
        )
        records = pages.where(F.col("low") == low).dropDuplicates(["digest"]).drop("low")
        met = found.join(asked, ["tree", "rank"]).join(records, "digest")
        ranks = F.transform("asked", lambda a: a["rank"] % PAGE_NODES)
        ends = met.select("tree", "subroot", "above", "asked", descend("digest", "records", ranks).alias("end"))
        found = ends.select("tree", "subroot", "above", F.inline(F.arrays_zip("asked", "end"))).select(
            "tree",
            "asked.rank",
            "end.digest",
            "subroot",
            F.concat("end.path", "above").alias("above"),
            "asked.request",
        )
    return found


def prove(manifest: Manifest, requested: DataFrame) -> DataFrame:
    """Rows of the manifest's ``leaves`` with ``subroot`` and ``proof``.

    A proof lists the levels from the leaf up to the root.  Each has ``others``,
    the digests that share a parent with the one on the path, and ``place``, how
    many of them stand left of it.  :func:`fold` leads from leaf and proof to
    the root.
    """
    columns = [F.col(f"request.`{c}`") for c in requested.columns]
    groups = manifest.groups
    tallest = groups.agg(F.max("levels")).first()[0]
    total = groups.agg(F.count(F.lit(1)).alias("n")).select(count_levels("n")).first()[0]
    start = requested.sparkSession.range(1 if manifest.root else 0).select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(total).alias("levels"),
        F.lit(manifest.root).cast("string").alias("digest"),
        F.lit(None).cast("string").alias("subroot"),
        F.expr(f"CAST(array() AS {_PATH})").alias("above"),
    )
    wanted = groups.join(requested.select("tree").distinct(), "tree", "left_semi").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("levels").alias("request")
    )
    subroots = _descend_trees(start, manifest.top_pages, total, wanted).select(
        F.col("rank").alias("tree"),
        F.col("request").alias("levels"),
        "digest",
        F.col("digest").alias("subroot"),
        "above",
    )
    leaves = requested.select("tree", "rank", F.struct(*requested.columns).alias("request"))
    found = _descend_trees(cut_lineage(subroots), manifest.pages, tallest or 0, leaves)
    return found.select(*columns, "subroot", F.col("above").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""

    def parent(node: Column, level: Column) -> Column:
        left = F.slice(level["others"], F.lit(1), level["place"])
        right = F.slice(level["others"], level["place"] + 1, F.lit(FAN_OUT))
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")), 256)

    return F.aggregate(proof, leaf, parent)


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """A proof for every row of ``documents``, checked against a copy in which some rows were altered.

    In the copy, ``n_chars`` is one too high where 7 divides the checksum of the id.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = documents.select(
        "doc_id",
        "lang",
        leaf(F.col("n_chars")).alias("leaf"),
        F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered"),
    )
    manifest = build_manifest(leaves)
    others = F.flatten(F.transform("proof", lambda level: level["others"]))
    return (
        prove(manifest, manifest.leaves)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            F.lit(manifest.root).cast("string").alias("root"),
            F.sha2(F.array_join(others, ""), 256).alias("proof_sha256"),
            fold(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
