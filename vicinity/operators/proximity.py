"""Proximity joins between two tables of points.

A distance predicate alone leaves Spark with a nested-loop join over every
pair.  ``radius_join`` rewrites it as an equi-join on grid cells plus the
exact distance test:

* great-circle distance: points are placed on a sphere of radius 6371 km in
  3-D and binned into cubes of side slightly above the radius.  A chord is
  never longer than its arc, so two points within the radius lie in the same
  or adjacent cubes; one side is expanded to those of its 27 surrounding cubes
  in which the radius reaches a part of the sphere.  There is no seam at longitude 180 and no special case at the poles.
* planar distance (degrees × 100, no wrap): square cells of side
  radius / 100 degrees, with 9 surrounding cells.

Each pair is produced once.  The join shuffles both sides on the cell key;
dense cells (city centres) are split by adaptive execution's skew-join
handling.  Output grows with local density squared, so callers carry few
columns and aggregate straight after the join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity import session
from vicinity.functions import geo

HAVERSINE = "haversine"
PLANAR = "planar"

#: Rows of a join's right side, copies included, that are sent to every task: about 100 MB.
BROADCAST_ROWS = 1_000_000
#: A salted join uses the usual number of tasks unless they would have fewer or more pairs than this.
LEAST_PAIRS, MOST_PAIRS = 200_000, 50_000_000
#: The most pairs of a task that also sums them up, so that its groups fit into memory.
MOST_SUMMED_PAIRS = 2_000_000
#: Keys with more than a task's share of pairs divided by this are split.
SPLITS = 8

#: Side of the smallest cells in which the nearest venues are looked for.
FINEST_KM = 2.0**-7
#: Such cells are not divided further once they hold fewer than this times k venues.
CROWD = 4


def distance(metric: str, lat1, lon1, lat2, lon2):
    if metric == HAVERSINE:
        return geo.haversine_km(lat1, lon1, lat2, lon2)
    if metric == PLANAR:
        return geo.planar_km(lat1, lon1, lat2, lon2)
    raise ValueError(f"unknown metric {metric!r}")


def _cells(metric: str, lat: str, lon: str, radius_km: float):
    if metric == HAVERSINE:
        return geo.sphere_cell(lat, lon, geo.grid_side(radius_km)), 3
    return geo.planar_cell(lat, lon, geo.grid_side(radius_km / geo.PLANAR_KM_PER_DEGREE)), 2


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    metric: str = HAVERSINE,
    left_coords: tuple[str, str] = ("latitude", "longitude"),
    right_coords: tuple[str, str] = ("v_latitude", "v_longitude"),
    distance_col: str | None = "distance_km",
    expand: str = "right",
    on: Sequence[str] = (),
    balanced: bool = False,
    together: bool = False,
) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows within ``radius_km`` (inclusive).

    The two inputs must have disjoint column names, but for the columns in
    ``on``, in which the rows of a pair must be equal.  Rows with a NULL
    coordinate never pair.  The result has every column of both inputs plus
    ``distance_col`` (left out when it is None).  ``expand`` names the side
    copied to neighbouring cells (choose the smaller one).  With ``balanced``
    every task gets about the same number of pairs (see ``balanced_join``); both
    inputs should then be cheap to read twice.

    With ``together`` the work is always dealt by counted pairs, so neither side is
    sent whole to every task, and the columns it is dealt by stay in the result.  All
    pairs of a left row are in one task then: grouping by these columns, those in
    ``on`` and the left row's own needs no shuffle.  The right side has to be
    the one copied then.

    For the great-circle metric the test runs on the chord between the
    points' 3-D positions, computed once per point: a pair whose squared chord
    is clearly below (above) the chord of the radius is in (out); only pairs
    within a 1e-9 relative band of the threshold evaluate the haversine, so
    the result is exactly the haversine rule at a fraction of its cost.
    """
    if radius_km < 0 or math.isnan(radius_km):
        raise ValueError("radius must be a non-negative number")
    llat, llon = left_coords
    rlat, rlon = right_coords
    lcells, dims = _cells(metric, llat, llon, radius_km)
    rcells, _ = _cells(metric, rlat, rlon, radius_km)
    keys = [f"_cell{d}" for d in range(dims)]

    def located(df, lat, lon):
        return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())

    L = located(left, llat, llon).withColumns(dict(zip(keys, lcells)))
    R = located(right, rlat, rlon).withColumns(dict(zip(keys, rcells)))
    helper = list(keys)
    if metric == HAVERSINE:
        L = L.withColumns(dict(zip(("_lx", "_ly", "_lz"), geo.sphere_xyz(llat, llon))))
        R = R.withColumns(dict(zip(("_rx", "_ry", "_rz"), geo.sphere_xyz(rlat, rlon))))
        helper += ["_lx", "_ly", "_lz", "_rx", "_ry", "_rz"]
    def expanded(df):
        # Each point visits its own cell and the neighbouring cells: one
        # explode of (cell - 1, cell, cell + 1) per axis, 3^dims rows per point.
        for k in keys:
            others = [c for c in df.columns if c != k]
            df = df.select(*others, F.explode(F.sequence(F.col(k) - 1, F.col(k) + 1)).alias(k))
        return df

    def reached(df, side):
        return df.where(_reaches([f"_{side}{a}" for a in "xyz"], keys, radius_km)) if metric == HAVERSINE else df

    if expand == "right":
        R = reached(expanded(R), "r")
    elif expand == "left":
        L = reached(expanded(L), "l")
    else:
        raise ValueError("expand must be 'left' or 'right'")
    if together:
        if expand != "right":
            raise ValueError("together needs expand='right'")
        pairs = salted_join(L, R, [*keys, *on], _usual_tasks(left), MOST_SUMMED_PAIRS)
        helper = [c for c in helper if c not in keys]
    else:
        join = balanced_join if balanced else DataFrame.join
        pairs = join(L, R, [*keys, *on])
    dist = distance(metric, F.col(llat), F.col(llon), F.col(rlat), F.col(rlon))
    exact = dist <= F.lit(float(radius_km))
    if metric == HAVERSINE:
        c2 = geo.chord_for_arc_km(float(radius_km)) ** 2
        dx, dy, dz = (F.col(f"_l{a}") - F.col(f"_r{a}") for a in "xyz")
        d2 = dx * dx + dy * dy + dz * dz
        # Most pairs in neighbouring cells are too far apart: the first test drops them.
        keep = (d2 <= F.lit(c2 * (1 + 1e-9) + 1e-18)) & ((d2 <= F.lit(c2 * (1 - 1e-9))) | exact)
    else:
        keep = exact
    kept = pairs.where(keep).drop(*helper)
    return kept.withColumn(distance_col, dist) if distance_col else kept


def _reaches(point: Sequence[str], cell: Sequence[str], radius_km: float) -> F.Column:
    """Whether a cube of the grid has a part of the sphere within the radius of a point.

    Of the 27 cubes around a point about half do not.  A little slack allows for rounding.
    """
    side = F.lit(geo.grid_side(radius_km))
    gaps, nearest, farthest = [], [], []
    for p, c in zip(map(F.col, point), map(F.col, cell)):
        low, high = c * side, (c + 1) * side
        gaps.append(F.greatest(low - p, p - high, F.lit(0.0)))
        nearest.append(F.greatest(low, -high, F.lit(0.0)))
        farthest.append(F.greatest(-low, high))
    from_point, from_centre, to_centre = (sum(d * d for d in axes) for axes in (gaps, nearest, farthest))
    return (
        (from_point <= (radius_km + 1e-6) ** 2)
        & (from_centre <= (geo.EARTH_RADIUS_KM + 1e-6) ** 2)
        & (to_centre >= (geo.EARTH_RADIUS_KM - 1e-6) ** 2)
    )


def _usual_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def balanced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with about the same number of pairs in every task.

    A dense cell is small in bytes and large in pairs, so Spark would neither
    split it nor start enough tasks.  If ``right``, with its copies in all cells,
    is small enough, every task gets it whole and left rows are dealt evenly,
    whatever their cell; otherwise the work is dealt by counted pairs.
    """
    usual = _usual_tasks(left)
    # A plain count is summed up where the rows are; a limit would first send rows to one task.
    if right.count() <= BROADCAST_ROWS:
        # A number of partitions given here is kept by Spark.  In order of their keys, left
        # rows meet right rows that the processor still has at hand.
        dealt = left.repartition(usual, *left.columns).sortWithinPartitions(*keys)
        return dealt.join(F.broadcast(right), list(keys))
    return salted_join(left, right, keys, usual).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], usual: int, most_pairs: int = MOST_PAIRS
) -> DataFrame:
    """Inner join on ``keys`` by shuffles, dealt by the number of pairs.

    The pairs of each key are counted first.  The number of tasks follows from
    their sum (``usual`` unless they would have too few or too many), and a key
    with more than a fraction of a task's share is split: its left rows are spread
    over several salts and its right rows are copied to each.  The result is dealt by
    ``keys`` and ``_salt``.
    """
    of_left, of_right = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for df, name in ((left, "_l"), (right, "_r"))
    )
    counts = of_left.join(of_right, list(keys)).select(*keys, (F.col("_l") * F.col("_r")).alias("_pairs"))
    counts = session.cut_lineage(counts)
    total = counts.agg(F.sum("_pairs")).first()[0] or 0
    tasks = max(min(usual, total // LEAST_PAIRS), total // most_pairs, 1)
    share = max(total // (tasks * SPLITS), 1)
    # At most tasks * SPLITS keys have more than a share, whatever the size of the input.
    heavy = F.broadcast(
        counts.where(F.col("_pairs") > share).select(*keys, F.ceil(F.col("_pairs") / share).cast("int").alias("_salts"))
    )
    salts = F.coalesce("_salts", F.lit(1))
    own = F.pmod(F.xxhash64(*[c for c in left.columns if c not in keys]), salts).cast("int").alias("_salt")
    spread = left.join(heavy, list(keys), "left").select(*left.columns, own)
    every = F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
    copied = right.join(heavy, list(keys), "left").select(*right.columns, every)
    salted = [*keys, "_salt"]
    return spread.repartition(tasks, *salted).join(copied.repartition(tasks, *salted), salted)


def with_neighbour_measures(
    listings: DataFrame,
    venues: DataFrame,
    radius_km: float = 1.0,
    metric: str = HAVERSINE,
    key: str = "id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every listing with its neighbour measures; a listing with none gets 0 and NULLs.

    ``listings`` needs ``key``, ``latitude`` and ``longitude``; ``venues``
    needs ``business_id``, ``latitude``, ``longitude``, ``stars`` and
    ``review_count``.  The listings' columns in ``carry`` come along (their greatest
    values, should a key repeat), so that nothing has to be joined back for them.  The listing rows are unioned with the measures as markers,
    so that an aggregation on ``key`` yields every listing without a join back.
    """
    L = listings.select(key, "latitude", "longitude")
    V = venues.select(
        F.col("latitude").alias("v_latitude"),
        F.col("longitude").alias("v_longitude"),
        F.col("stars").cast("double").alias("v_stars"),
        F.col("review_count").cast("double").alias("v_weight"),
    )
    pairs = radius_join(L, V, radius_km, metric, distance_col=None, balanced=True)
    s, w = F.col("v_stars"), F.col("v_weight")
    n = F.count(F.lit(1))
    weighted = F.when((n == F.count(s * w)) & (F.sum(w) != 0), F.try_divide(F.sum(s * w), F.sum(w)))
    # Pairs are many, so they are summed up as the join finds them, before any union.
    measured = pairs.groupBy(key).agg(
        F.avg(s).alias("avg_rating_nearby"),
        weighted.alias("weighted_avg_rating_nearby"),
        n.alias("restaurant_count_1km"),
    )
    # Markers come from the same projected subtree as the join input, so the
    # listings are computed (and shuffled) once and the exchange is reused.
    markers = listings.select(
        key,
        *carry,
        F.lit(None).cast("double").alias("avg_rating_nearby"),
        F.lit(None).cast("double").alias("weighted_avg_rating_nearby"),
        F.lit(0).cast("long").alias("restaurant_count_1km"),
    )
    # A key has one measured row at most; the greatest value is that row's, or the marker's.
    both = measured.unionByName(markers, allowMissingColumns=True)
    return both.groupBy(key).agg(*[F.max(c).alias(c) for c in both.columns if c != key])


def top_k_per_key(df: DataFrame, key: str, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``key`` by ``order`` (row_number; Spark applies a
    per-partition limit before the shuffle for this pattern)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _box_bounds(box: str) -> tuple[F.Column, F.Column]:
    """Chord lower and upper bounds from a listing's 3-D point to a venue-cell box."""
    lo_terms, hi_terms = [], []
    for axis in ("x", "y", "z"):
        q, lo, hi = F.col(f"_q{axis}"), F.col(f"{box}.{axis}0"), F.col(f"{box}.{axis}1")
        gap = F.greatest(lo - q, q - hi, F.lit(0.0))
        far = F.greatest(F.abs(q - lo), F.abs(q - hi))
        lo_terms.append(gap * gap)
        hi_terms.append(far * far)
    return F.sqrt(lo_terms[0] + lo_terms[1] + lo_terms[2]), F.sqrt(hi_terms[0] + hi_terms[1] + hi_terms[2])


def _cells_of(venues: DataFrame, halvings: int) -> DataFrame:
    """Cells of ``2**halvings`` finest cells a side: place ``_c``, venue count ``_n`` and 3-D box."""
    return venues.groupBy(_cell_of("_f", halvings).alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.struct(
            *[f(f"_v{a}").alias(f"{a}{end}") for a in ("x", "y", "z") for end, f in ((0, F.min), (1, F.max))]
        ).alias("_box"),
    )


def _cell_of(place: str, halvings: int):
    return F.struct(*[F.shiftright(F.col(f"{place}.{a}"), halvings).alias(a) for a in ("x", "y", "z")])


def _nearest_cells(pairs: DataFrame, k: int, key: str) -> DataFrame:
    """Of each listing's cells, those that can hold one of its ``k`` nearest venues.

    A cell is out if it lies wholly beyond the distance within which other cells
    are sure to have ``k`` venues.
    """
    lower, upper = _box_bounds("_box")
    bounded = pairs.withColumns({"_lb": lower, "_ub": upper})
    by_upper = Window.partitionBy(key).orderBy("_ub").rowsBetween(Window.unboundedPreceding, 0)
    reached = bounded.withColumn("_sure", F.when(F.sum("_n").over(by_upper) >= k, F.col("_ub")))
    limit = reached.withColumn("_limit", F.min("_sure").over(Window.partitionBy(key)))
    near = limit.where(F.col("_limit").isNull() | (F.col("_lb") <= F.col("_limit") + F.lit(1e-9)))
    return near.drop("_n", "_box", "_lb", "_ub", "_sure", "_limit")


def nearest_k(
    listings: DataFrame,
    venues: DataFrame,
    k: int,
    key: str = "id",
    checkpoint=session.cut_lineage,
) -> DataFrame:
    """The ``k`` nearest venues of each listing by great-circle distance.

    Exact search from large cells to small ones.  Each listing starts with a few
    cells that hold all venues.  In every round its cells are replaced by the
    smaller ones inside them, and those that cannot hold any of its ``k`` nearest
    venues are left out.  Once cells hold few venues, the venues of the remaining
    ones are measured.  So a listing meets a number of cells and venues that
    depends on ``k``, not on how many venues there are or how far away they lie.
    A listing gets all venues if there are fewer than ``k``.
    """
    L = listings.select(key, "latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    L = L.withColumns(dict(zip(("_qx", "_qy", "_qz"), geo.sphere_xyz("latitude", "longitude"))))
    V = venues.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "business_id", F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude")
    )
    V = V.withColumns(dict(zip(("_vx", "_vy", "_vz"), geo.sphere_xyz("v_latitude", "v_longitude"))))
    finest = [F.floor(F.col(f"_v{a}") / FINEST_KM).cast("long").alias(a) for a in ("x", "y", "z")]
    V = checkpoint(V.withColumn("_f", F.struct(*finest)))
    extents = V.agg(*[F.max(f"_v{a}") - F.min(f"_v{a}") for a in ("x", "y", "z")]).first()
    # At most five cells along each axis to start with.
    halvings = max(0, math.ceil(math.log2(max(max(e or 0.0 for e in extents) / 4, FINEST_KM) / FINEST_KM)))
    cells = checkpoint(_cells_of(V, halvings))
    pairs = L.crossJoin(F.broadcast(cells))
    while True:
        pairs = checkpoint(_nearest_cells(pairs, k, key))
        # How many venues share a cell with a venue, on average.
        crowd = cells.agg(F.sum(F.col("_n") * F.col("_n")) / F.sum("_n")).first()[0] or 0
        if not halvings or crowd <= CROWD * k:
            break
        finer = max(halvings - 2, 0)
        cells = checkpoint(_cells_of(V, finer))
        inside = cells.withColumnRenamed("_c", "_inner").withColumn("_c", _cell_of("_inner", halvings - finer))
        pairs = balanced_join(pairs, inside, ["_c"]).drop("_c").withColumnRenamed("_inner", "_c")
        halvings = finer
    found = balanced_join(
        pairs.select(key, "latitude", "longitude", "_c"),
        V.select("business_id", "v_latitude", "v_longitude", _cell_of("_f", halvings).alias("_c")),
        ["_c"],
    )
    apart = distance(HAVERSINE, "latitude", "longitude", "v_latitude", "v_longitude")
    measured = found.select(key, "business_id", apart.alias("distance_km"))
    order = [F.col("distance_km").asc(), F.col("business_id").asc()]
    return top_k_per_key(measured, key, order, k).select(key, "rank", "business_id", "distance_km")


def radius_to_reach(
    listings: DataFrame,
    venues: DataFrame,
    k: int,
    radii: Sequence[float],
    key: str = "id",
    checkpoint=session.cut_lineage,
    per_round: int = 3,
) -> DataFrame:
    """Per listing, the smallest radius in ``radii`` holding at least ``k`` venues.

    Radii are taken ``per_round`` at a time: one join at the largest radius of
    the round counts the venues within each of its radii, and only listings
    not yet settled go on to the next round.  Dense areas settle in the first
    round at small radii, so pair counts stay low where venues crowd.
    Unsettled listings get NULL and their count at the last radius.
    """
    radii = sorted(float(r) for r in radii)
    L = listings.select(key, "latitude", "longitude")
    V = venues.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("latitude").alias("v_latitude"), F.col("longitude").alias("v_longitude")
    )
    rounds = [radii[i : i + per_round] for i in range(0, len(radii), per_round)]
    parts = []
    pending = L
    for n, group in enumerate(rounds):
        last = n == len(rounds) - 1
        pairs = radius_join(pending, V, group[-1], HAVERSINE, balanced=True).select(key, "distance_km")
        markers = pending.select(key, F.lit(None).cast("double").alias("distance_km"))
        counts = (
            pairs.unionByName(markers)
            .groupBy(key)
            .agg(*[F.count(F.when(F.col("distance_km") <= r, 1)).alias(f"_n{i}") for i, r in enumerate(group)])
        )
        reached = F.coalesce(
            *[F.when(F.col(f"_n{i}") >= k, F.struct(F.lit(r).alias("radius_km"), F.col(f"_n{i}").alias("venue_count")))
              for i, r in enumerate(group)]
        )
        counts = checkpoint(counts.withColumn("_reached", reached))
        parts.append(
            counts.where(F.col("_reached").isNotNull()).select(key, "_reached.radius_km", "_reached.venue_count")
        )
        if last:
            parts.append(
                counts.where(F.col("_reached").isNull()).select(
                    key, F.lit(None).cast("double").alias("radius_km"), F.col(f"_n{len(group) - 1}").alias("venue_count")
                )
            )
            break
        pending = checkpoint(pending.join(counts.where(F.col("_reached").isNull()).select(key), key, "left_semi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
