"""Density clusters of points on the sphere.

A point is a core point if enough points, itself included, lie within the
radius.  Core points within the radius of each other share a cluster, and so do
all that a chain of them links; other points join their nearest core point.

The sphere is cut into cells so small that all points of a cell are within the
radius of each other.  A cell with enough points therefore holds only core points
of one cluster, so dense places need no distances: only points of sparse cells
are measured, and clusters grow over cells, not over pairs of points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity.functions import geo
from vicinity.operators.graph import connected_components
from vicinity.operators.proximity import radius_join
from vicinity.session import cut_lineage

AXES = ("x", "y", "z")
#: Points within the radius of each other lie at most so many cells apart on an axis.
REACH = 2


def _places(points: DataFrame, key: str, side_km: float) -> DataFrame:
    """Points at the same position as one row: how many there are, the smallest key, cell and cell total."""
    alike = points.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("points"), F.min(key).alias("first")
    )
    xyz = dict(zip(AXES, geo.sphere_xyz("latitude", "longitude"), strict=True))
    cell = F.struct(*[F.floor(F.col(a) / side_km).alias(a) for a in AXES])
    in_cell = F.sum("points").over(Window.partitionBy("cell"))
    return alike.withColumns(xyz).withColumn("cell", cell).withColumn("in_cell", in_cell)


def _squared_gap(box: str, other: str) -> Column:
    """Squared distance between the nearest sides of two boxes."""
    gaps = [F.greatest(F.col(f"{box}_low.{a}") - F.col(f"{other}_high.{a}"),
                       F.col(f"{other}_low.{a}") - F.col(f"{box}_high.{a}"), F.lit(0.0)) for a in AXES]
    return sum(g * g for g in gaps[1:]) + gaps[0] * gaps[0]


def _neighbouring_cells(core: DataFrame, chord: float) -> DataFrame:
    """Pairs of cells with core places that may be within the radius of each other.

    ``a`` and ``b`` are the smallest keys in them.  ``linked`` tells whether
    places on their edges already are close enough.
    """
    place = F.struct(*AXES)
    edges = F.array(*[f(place, F.col(a)) for a in AXES for f in (F.min_by, F.max_by)])
    cells = core.groupBy("cell").agg(
        F.min("first").alias("node"),
        F.struct(*[F.min(a).alias(a) for a in AXES]).alias("low"),
        F.struct(*[F.max(a).alias(a) for a in AXES]).alias("high"),
        edges.alias("edges"),
    )
    cells = cut_lineage(cells)
    steps = range(-REACH, REACH + 1)
    # Half of the surroundings: each pair of cells meets once.
    around = [(i, j, k) for i in steps for j in steps for k in steps if (i, j, k) > (0, 0, 0)]
    offsets = ", ".join(f"struct(cell.x + {i} AS x, cell.y + {j} AS y, cell.z + {k} AS z)" for i, j, k in around)
    left = cells.selectExpr(
        "cell AS a_cell", "node AS a", "low AS a_low", "high AS a_high", "edges AS a_edges",
        f"explode(array({offsets})) AS b_cell",
    )
    right = cells.selectExpr("cell AS b_cell", "node AS b", "low AS b_low", "high AS b_high", "edges AS b_edges")
    apart = "pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2)"
    linked = f"exists(a_edges, p -> exists(b_edges, q -> {apart} <= {chord**2 * (1 - 1e-9)!r}D))"
    near = left.join(right, "b_cell").where(_squared_gap("a", "b") <= chord**2 * (1 + 1e-9))
    return near.withColumn("linked", F.expr(linked)).drop("a_edges", "b_edges")


def _measured_links(pairs: DataFrame, core: DataFrame, radius_km: float, chord: float) -> DataFrame:
    """Those of ``pairs`` of cells that hold two places within the radius."""

    def side(name: str) -> DataFrame:
        return core.select(
            F.col("cell").alias(f"{name}_cell"),
            F.struct(*AXES).alias(f"{name}_at"),
            F.col("latitude").alias(f"{name}_lat"),
            F.col("longitude").alias(f"{name}_lon"),
        )

    def reaches(name: str, other: str) -> Column:
        """Whether a place is near enough to the other cell's box to matter."""
        gaps = [
            F.greatest(F.col(f"{other}_low.{x}") - F.col(f"{name}_at.{x}"),
                       F.col(f"{name}_at.{x}") - F.col(f"{other}_high.{x}"), F.lit(0.0))
            for x in AXES
        ]
        return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2] <= chord**2 * (1 + 1e-9)

    met = pairs.join(side("a"), "a_cell").where(reaches("a", "b")).join(side("b"), "b_cell").where(reaches("b", "a"))
    return met.where(geo.haversine_km("a_lat", "a_lon", "b_lat", "b_lon") <= radius_km).select("a", "b").distinct()


def _cell_clusters(core: DataFrame, radius_km: float) -> DataFrame:
    """``node`` (the smallest key of a cell's core places) and ``cluster``, where the two differ."""
    chord = geo.chord_for_arc_km(radius_km)
    pairs = cut_lineage(_neighbouring_cells(core, chord))
    clusters = connected_components(pairs.where("linked"))
    # Only cells that are not in one cluster yet are worth measuring place by place.
    of_a = clusters.selectExpr("node AS a", "component AS a_cluster")
    of_b = clusters.selectExpr("node AS b", "component AS b_cluster")
    open_pairs = (
        pairs.where("NOT linked")
        .join(of_a, "a", "left")
        .join(of_b, "b", "left")
        .where("coalesce(a_cluster, a) <> coalesce(b_cluster, b)")
    )
    measured = _measured_links(open_pairs.select(*pairs.columns), core, radius_km, chord)
    # A chain through the first clusters: each of their cells is linked to its smallest.
    return connected_components(clusters.selectExpr("node AS a", "component AS b").unionByName(measured)).select(
        "node", F.col("component").alias("cluster")
    )


def density_clusters(points: DataFrame, key: str, radius_km: float, min_points: int) -> DataFrame:
    """``key``, ``is_core`` and ``cluster_id`` of every point.

    ``points`` has a unique ``key``, ``latitude`` and ``longitude``; points
    without a position are left out.  ``cluster_id`` is the smallest key among the
    core points of the cluster, null for points in none.  Of core points equally
    near, the one with the smallest key decides.  The radius is inclusive.
    """
    if not radius_km > 0:
        raise ValueError("the radius must be above 0")
    # The diagonal of a cell is just shorter than the chord of the radius.
    side = geo.chord_for_arc_km(radius_km) / math.sqrt(3) * (1 - 1e-9)
    points = points.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(key, "latitude", "longitude")
    places = cut_lineage(_places(points, key, side))
    around = places.select(
        F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude"), F.col("points").alias("v_points")
    )
    dense = F.col("in_cell") >= min_points
    sparse = places.where(~dense).select("latitude", "longitude")
    counted = (
        radius_join(sparse, around, radius_km, distance_col=None, expand="left")
        .groupBy("latitude", "longitude")
        .agg(F.sum("v_points").alias("near"))
    )
    judged = cut_lineage(
        places.join(counted, ["latitude", "longitude"], "left").withColumn(
            "is_core", dense | F.coalesce(F.col("near") >= min_points, F.lit(False))
        )
    )
    core = judged.where("is_core")
    clusters = _cell_clusters(core, radius_km)
    nodes = core.groupBy("cell").agg(F.min("first").alias("node")).join(clusters, "node", "left")
    in_cluster = cut_lineage(
        core.join(nodes.selectExpr("cell", "coalesce(cluster, node) AS cluster_id"), "cell").select(
            "latitude", "longitude", "first", "cluster_id"
        )
    )
    core_side = in_cluster.select(
        F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude"), "first", "cluster_id"
    )
    joined = (
        radius_join(judged.where("NOT is_core").select("latitude", "longitude"), core_side, radius_km, expand="left")
        .groupBy("latitude", "longitude")
        .agg(F.min(F.struct("distance_km", "first", "cluster_id"))["cluster_id"].alias("cluster_id"))
    )
    found = in_cluster.select("latitude", "longitude", F.lit(True).alias("is_core"), "cluster_id").unionByName(
        joined.select("latitude", "longitude", F.lit(False).alias("is_core"), "cluster_id")
    )
    return points.join(found, ["latitude", "longitude"], "left").select(
        key, F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster_id"
    )
