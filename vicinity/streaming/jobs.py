"""Structured Streaming jobs over the listing snapshot feed and the venue feed.

Sources are folders of files (Parquet snapshots, JSON-lines venue records)
read with declared schemas; each job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off.  Sinks are
``UpsertTable``s written from ``foreachBatch``: a batch replayed after a
restart finds its record and changes nothing.

``run`` processes everything available and stops (``availableNow``); a
long-running deployment uses a processing-time trigger instead.  Every batch
has fixed costs, so where deliveries are many files each, ``files_per_batch``
should take a delivery at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vicinity import session
from vicinity.functions import text as X
from vicinity.operators import cleaning, proximity
from vicinity.plans.pipeline import Pipeline
from vicinity.sources.schemas import LISTINGS_CLEAN, LISTINGS_RAW, VENUES_RAW
from vicinity.streaming.upsert import LIVE, UpsertTable

#: Rows arriving more than this many days after their scrape date are late.
LATE_AFTER_DAYS = 30

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

CLEAN_COLUMNS = [f.name for f in LISTINGS_CLEAN.fields]


def listing_stream(spark: SparkSession, feed: str, files_per_batch: int = 1) -> DataFrame:
    """The snapshot feed as a stream, a few files per micro-batch."""
    return spark.readStream.schema(LISTINGS_RAW).option("maxFilesPerTrigger", files_per_batch).parquet(feed)


def venue_stream(spark: SparkSession, feed: str, files_per_batch: int = 1) -> DataFrame:
    """The venue feed (JSON lines) as a stream with the declared nested schema."""
    return spark.readStream.schema(VENUES_RAW).option("maxFilesPerTrigger", files_per_batch).json(feed)


def start(
    stream: DataFrame,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    partitions: int | None = None,
) -> StreamingQuery:
    """Start to run ``each_batch`` over every available micro-batch.

    ``partitions``: in how many parts the stream keeps its state and shuffles a batch,
    by default ``spark.sql.shuffle.partitions``.  Spark does not merge small parts of a
    stream, and each of them costs a task and a file or two in every batch, so the
    number should suit a batch.  The checkpoint fixes it when the stream first starts.
    """
    conf = stream.sparkSession.conf
    usual = conf.get(SHUFFLE_PARTITIONS)
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf.set(SHUFFLE_PARTITIONS, str(partitions or usual))
    try:
        return writer.start()  # takes a copy of the settings
    finally:
        conf.set(SHUFFLE_PARTITIONS, usual)


def finish(*queries: StreamingQuery) -> None:
    """Wait until every query has run over what was available; if one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run(
    stream: DataFrame,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    partitions: int | None = None,
) -> None:
    """Run ``each_batch`` over every available micro-batch, then stop (see ``start``)."""
    finish(start(stream, each_batch, checkpoint, mode, partitions))


def _root(spark: SparkSession, root: str | None) -> str:
    return root or session.scratch_path(spark, "streams")


def current_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/current_listings", ["id"], "scrape_id")


def stream_current_listings(
    spark: SparkSession,
    feed: str,
    root: str | None = None,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Keep the current-listings table (latest scrape per id) up to date."""
    root = _root(spark, root)
    table = current_table(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch.withColumn(LIVE, F.lit(True)), batch_id)

    run(listing_stream(spark, feed, files_per_batch), each, f"{root}/_checkpoints/current_listings", partitions=partitions)
    return table.read().select(*[f.name for f in LISTINGS_RAW.fields])


def _judged(batch: DataFrame) -> DataFrame:
    """A batch's newest row per id with its cleaning verdict."""
    latest = cleaning.latest_rows(batch, columns=cleaning.CLEANING_INPUT_COLUMNS)
    return latest.withColumn("reason", cleaning.rejection_reason())


def clean_tables(spark: SparkSession, root: str) -> tuple[UpsertTable, UpsertTable]:
    return (
        UpsertTable(spark, f"{root}/listings_clean", ["id"], "scrape_id"),
        UpsertTable(spark, f"{root}/listings_quarantine", ["id"], "scrape_id"),
    )


def stream_clean_listings(
    spark: SparkSession,
    feed: str,
    root: str | None = None,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Clean snapshots as they arrive, keeping a clean table and a quarantine.

    Each batch judges its newest row per id.  A verdict is stored with the
    row's scrape id in both tables, live in one and a removal in the other,
    so the newest verdict per id decides where the listing is.
    """
    root = _root(spark, root)
    clean, quarantine = clean_tables(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        # The judged batch feeds two tables; keep it for both writes.  A lost
        # copy is recomputed from the replayable source files.
        judged = _judged(batch).persist()
        try:
            ok = F.col("reason").isNull()
            encoded = cleaning.encode_listing(judged, extra=("scrape_id", "reason"))
            clean.apply_batch(encoded.withColumn(LIVE, ok).drop("reason"), batch_id)
            quarantine.apply_batch(
                judged.select("id", "scrape_id", "market", "reason").withColumn(LIVE, ~ok), batch_id
            )
        finally:
            judged.unpersist()

    run(listing_stream(spark, feed, files_per_batch), each, f"{root}/_checkpoints/listings_clean", partitions=partitions)
    return clean.read().select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine side table kept by ``stream_clean_listings``."""
    return clean_tables(spark, root)[1].read().select("id", "scrape_id", "market", "reason")


def stream_nearby_features(
    spark: SparkSession,
    feed: str,
    tables_dir: str,
    root: str | None = None,
    radius_km: float = 1.0,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Neighbour measures of each listing, updated as snapshots arrive.

    The cleaned venue table is static: built once and materialised before
    the stream starts.  Each batch measures only the listings it touches.
    """
    root = _root(spark, root)
    venues = session.cut_lineage(Pipeline(spark, tables_dir).clean_venues)
    table = UpsertTable(spark, f"{root}/nearby_features", ["id"], "scrape_id")

    def each(batch: DataFrame, batch_id: int) -> None:
        judged = _judged(batch).persist()
        ok = judged.where(F.col("reason").isNull() & F.col("id").isNotNull())
        measures = proximity.with_neighbour_measures(ok, venues, radius_km, carry=["scrape_id"])
        live = measures.withColumn(LIVE, F.lit(True))
        gone = judged.where(F.col("reason").isNotNull()).select(
            "id",
            "scrape_id",
            F.lit(None).cast("double").alias("avg_rating_nearby"),
            F.lit(None).cast("double").alias("weighted_avg_rating_nearby"),
            F.lit(None).cast("long").alias("restaurant_count_1km"),
            F.lit(False).alias(LIVE),
        )
        try:
            table.apply_batch(live.unionByName(gone), batch_id)
        finally:
            judged.unpersist()

    run(listing_stream(spark, feed, files_per_batch), each, f"{root}/_checkpoints/nearby_features", partitions=partitions)
    return table.read().select("id", "avg_rating_nearby", "weighted_avg_rating_nearby", "restaurant_count_1km")


def _late_flag() -> F.Column:
    return X.arrived_after_days("last_scraped", "ingested_at", LATE_AFTER_DAYS)


def late_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/late_rows", ["id", "scrape_id"], "ingested_at")


def start_late_rows(
    spark: SparkSession, feed: str, root: str, files_per_batch: int, partitions: int | None
) -> StreamingQuery:
    """Start to route late rows to their side table."""
    table = late_table(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(_late_flag()).select(
            "id",
            "scrape_id",
            "market",
            "last_scraped",
            "ingested_at",
            F.floor(X.days_after_midnight("last_scraped", "ingested_at")).cast("int").alias("lateness_days"),
            F.lit(True).alias(LIVE),
        )
        table.apply_batch(late, batch_id)

    stream = listing_stream(spark, feed, files_per_batch)
    return start(stream, each, f"{root}/_checkpoints/late_rows", partitions=partitions)


def stream_late_rows(
    spark: SparkSession,
    feed: str,
    root: str | None = None,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Route rows arriving more than 30 days after their scrape date to a side table."""
    root = _root(spark, root)
    finish(start_late_rows(spark, feed, root, files_per_batch, partitions))
    table = late_table(spark, root)
    return table.read().select("id", "scrape_id", "market", "last_scraped", "ingested_at", "lateness_days")


def stream_scrape_counts(
    spark: SparkSession,
    feed: str,
    root: str | None = None,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Listings and mean price per market and scrape date, late rows excluded.

    A streaming aggregation with a watermark on the scrape date: state for a
    (market, date) group, and for the (id, scrape) de-duplication, is dropped
    once rows of dates 30 days later have arrived, by which time any further
    row of that group would be late anyway.  Late rows go to the late-row side
    table, by a stream that runs at the same time.  Updated groups are upserted
    each batch.
    """
    root = _root(spark, root)
    counts = UpsertTable(spark, f"{root}/scrape_counts", ["market", "last_scraped"], "_batch")
    stream = listing_stream(spark, feed, files_per_batch)
    event = F.timestamp_seconds(F.unix_date("last_scraped").cast("long") * 86400)
    on_time = (
        stream.where(~_late_flag())
        .withColumn("_event", event)
        .withWatermark("_event", f"{LATE_AFTER_DAYS} days")
        .dropDuplicates(["id", "scrape_id", "_event"])
        .withColumn("_price", X.parse_currency("price"))
    )
    agg = on_time.groupBy("market", "last_scraped", "_event").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("_price").alias("priced"),
        F.avg("_price").alias("avg_price"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("_event").withColumn("_batch", F.lit(batch_id).cast("long")).withColumn(LIVE, F.lit(True))
        counts.apply_batch(rows, batch_id)

    finish(
        start(agg, each, f"{root}/_checkpoints/scrape_counts", "update", partitions),
        start_late_rows(spark, feed, root, files_per_batch, partitions),
    )
    return counts.read().select("market", "last_scraped", "listings", "priced", "avg_price")


def price_drops(snapshots: Column, drop_percent: int) -> Column:
    """Those of a listing's snapshots that cost at least ``drop_percent`` less than the one before.

    ``snapshots`` is an array of (scrape_id, last_scraped, price) in order of scrape_id.
    """

    def with_old_price(s: Column, place: Column) -> Column:
        return F.struct(
            s["scrape_id"].alias("scrape_id"),
            s["last_scraped"].alias("last_scraped"),
            F.when(place > 0, F.get(snapshots, place - 1)["price"]).alias("old_price"),
            s["price"].alias("new_price"),
        )

    left = F.lit(100 - drop_percent).cast("long")
    return F.filter(
        F.transform(snapshots, with_old_price),
        lambda s: F.lit(100).cast("long") * s["new_price"] <= left * s["old_price"],
    )


def stream_price_drops(
    spark: SparkSession,
    feed: str,
    root: str | None = None,
    drop_percent: int = 20,
    files_per_batch: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Keep a table of listings whose price fell sharply since the previous scrape.

    The stream's state holds the priced snapshots of each listing, a few numbers a
    scrape.  A snapshot may arrive however late: every batch judges the listings it
    touches anew, and their alerts replace the earlier ones, so a late snapshot can
    add, change or withdraw them.
    """
    root = _root(spark, root)
    table = UpsertTable(spark, f"{root}/price_drops", ["id"], "_batch")
    priced = (
        listing_stream(spark, feed, files_per_batch)
        .select("id", "scrape_id", "last_scraped", X.parse_currency("price").alias("price"))
        .where("price > 0")
    )
    # A set, so rows delivered twice count once.
    seen = priced.groupBy("id").agg(F.collect_set(F.struct("scrape_id", "last_scraped", "price")).alias("snapshots"))

    def each(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.select("id", F.array_sort("snapshots").alias("snapshots"))
        alerts = ordered.select("id", price_drops(F.col("snapshots"), drop_percent).alias("alerts"))
        stamped = alerts.withColumn("_batch", F.lit(batch_id).cast("long"))
        table.apply_batch(stamped.withColumn(LIVE, F.size("alerts") > 0), batch_id)

    run(seen, each, f"{root}/_checkpoints/price_drops", "update", partitions)
    return table.read().select("id", F.inline("alerts"))


def stream_venue_categories(spark: SparkSession, feed: str, tables_dir: str, root: str | None = None) -> DataFrame:
    """Classify businesses as venue records arrive; one row per business."""
    root = _root(spark, root)
    rules = Pipeline(spark, tables_dir).rules
    table = UpsertTable(spark, f"{root}/venue_categories", ["business_id"], "business_id")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = cleaning.venue_category_rows(batch, rules).drop("categories").withColumn(LIVE, F.lit(True))
        table.apply_batch(rows, batch_id)

    run(venue_stream(spark, feed), each, f"{root}/_checkpoints/venue_categories")
    return table.read().select("business_id", "city", "cuisine_country", "food_type", "final_category")
