"""Listings over time: a history table and a price index, from stacked snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vicinity.functions import text as X
from vicinity.plans.exports import publish_table
from vicinity.sources.tables import Inputs

#: Attributes whose changes the history table follows, as raw text.
FOLLOWED = ("price", "room_type", "host_is_superhost", "neighbourhood_cleansed")


def snapshots_once(snapshots: DataFrame, *columns: str) -> DataFrame:
    """``id``, ``scrape_id`` and ``columns``, without rows delivered twice.

    Rows are dealt by listing from the start, so later windows over a listing's
    snapshots need no further shuffle.
    """
    kept = snapshots.select("id", "scrape_id", *columns)
    return kept.repartition("id").dropDuplicates(["id", "scrape_id"])


def periods(snapshots: DataFrame, attributes: tuple[str, ...] = FOLLOWED) -> DataFrame:
    """Runs of successive snapshots in which an attribute of a listing stays the same.

    ``snapshots`` has id, scrape_id, last_scraped and the attributes.  Nulls equal
    each other and nothing else.  ``valid_to`` is where the next period starts,
    null for the last.
    """
    values = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    ).alias("v")
    rows = snapshots_once(snapshots, "last_scraped", *attributes).select("id", "scrape_id", "last_scraped", values)
    rows = rows.select("id", "v.attribute", "scrape_id", "last_scraped", "v.value")
    listing = Window.partitionBy("id", "attribute").orderBy("scrape_id")
    before = F.lag(F.struct("value")).over(listing)  # a struct, as a null value differs from no snapshot
    starts = F.when(before.isNull() | ~before["value"].eqNullSafe(F.col("value")), 1).otherwise(0)
    runs = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(listing))
    first = F.min(F.struct("scrape_id", "last_scraped", "value"))
    found = runs.groupBy("id", "attribute", "run").agg(first.alias("first"), F.count(F.lit(1)).alias("snapshots"))
    following = Window.partitionBy("id", "attribute").orderBy("run")
    return found.select(
        "id",
        "attribute",
        F.col("first.scrape_id").alias("from_scrape_id"),
        F.col("first.last_scraped").alias("valid_from"),
        F.lead("first.last_scraped").over(following).alias("valid_to"),
        F.col("first.value").alias("value"),
        "snapshots",
    )


def listing_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish what each listing looked like when, and return the table as written."""
    return publish_table(spark, "listing_history", periods(Inputs(spark, tables_dir).listings_raw), root)


def matched_index(snapshots: DataFrame) -> DataFrame:
    """The price level of each market from scrape to scrape, over listings priced in both.

    ``snapshots`` has id, scrape_id, market, last_scraped and price as text.  The
    change of a scrape is the geometric mean of price over previous price; the
    index starts at 100 and keeps its level where no listing matches.
    """
    scrapes = snapshots.groupBy("market", "scrape_id").agg(F.min("last_scraped").alias("last_scraped"))
    market = Window.partitionBy("market").orderBy("scrape_id")
    scrapes = scrapes.withColumn("previous", F.lag("scrape_id").over(market))
    priced = snapshots_once(snapshots, "market", "price").withColumn("price", X.parse_currency("price"))
    priced = priced.where("price > 0")
    last = F.lag(F.struct("scrape_id", "price")).over(Window.partitionBy("id", "market").orderBy("scrape_id"))
    # Sums per scrape and scrape before it: few rows, whatever the number of listings.
    ratios = (
        priced.withColumn("last", last)
        .where("last IS NOT NULL")
        .groupBy("market", "scrape_id", F.col("last.scrape_id").alias("previous"))
        .agg(F.count(F.lit(1)).alias("matched"), F.avg(F.ln("price") - F.ln("last.price")).alias("log_change"))
    )
    joined = scrapes.join(ratios, ["market", "scrape_id", "previous"], "left")
    level = F.sum(F.coalesce("log_change", F.lit(0.0))).over(market)
    return joined.select(
        "market",
        "scrape_id",
        "last_scraped",
        F.coalesce("matched", F.lit(0)).alias("matched"),
        F.exp("log_change").alias("change"),
        (100 * F.exp(level)).alias("price_index"),
    )


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's price level from scrape to scrape, free of changes in what is on offer."""
    return matched_index(Inputs(spark, tables_dir).listings_raw)


# Expected-result SQL (DuckDB).
LISTING_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (id, scrape_id) * FROM listings_raw),
long AS ({" UNION ALL ".join(
    f"SELECT id, '{a}' AS attribute, scrape_id, last_scraped, {a} AS value FROM once" for a in FOLLOWED
)}),
marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts
  FROM long WINDOW w AS (PARTITION BY id, attribute ORDER BY scrape_id)
),
ends AS (
  SELECT *, lead(last_scraped) OVER w AS valid_to, lead(place) OVER w AS next_place
  FROM (SELECT *, row_number() OVER (PARTITION BY id, attribute ORDER BY scrape_id) AS place,
          count(*) OVER (PARTITION BY id, attribute) AS every FROM marked)
  WHERE starts WINDOW w AS (PARTITION BY id, attribute ORDER BY scrape_id)
)
SELECT id, attribute, scrape_id AS from_scrape_id, last_scraped AS valid_from, valid_to, value,
  coalesce(next_place, every + 1) - place AS snapshots
FROM ends"""

MARKET_PRICE_INDEX_SQL = """
WITH scrapes AS (
  SELECT market, scrape_id, min(last_scraped) AS last_scraped,
    lag(scrape_id) OVER (PARTITION BY market ORDER BY scrape_id) AS previous
  FROM listings_raw GROUP BY market, scrape_id
),
priced AS (
  SELECT DISTINCT ON (id, scrape_id) id, scrape_id, market,
    TRY_CAST(trunc(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,18))) AS INTEGER) AS price
  FROM listings_raw
),
changes AS (
  SELECT s.market, s.scrape_id, count(*) AS matched, avg(ln(new.price / old.price)) AS log_change
  FROM scrapes s
  JOIN priced new ON new.market = s.market AND new.scrape_id = s.scrape_id AND new.price > 0
  JOIN priced old ON old.market = s.market AND old.scrape_id = s.previous AND old.id = new.id AND old.price > 0
  GROUP BY s.market, s.scrape_id
)
SELECT s.market, s.scrape_id, s.last_scraped, coalesce(matched, 0) AS matched, exp(log_change) AS change,
  100 * exp(sum(coalesce(log_change, 0)) OVER (PARTITION BY s.market ORDER BY s.scrape_id)) AS price_index
FROM scrapes s LEFT JOIN changes c ON c.market = s.market AND c.scrape_id = s.scrape_id"""
