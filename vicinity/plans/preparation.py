"""Preparation jobs: current listings, cleaning, classification and audits.

Each job takes a session and the folder holding the raw tables and returns a
lazy DataFrame.  Jobs that publish a table take an output folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.functions import text as X
from vicinity.operators import aggregates, cleaning
from vicinity.plans.pipeline import (
    CONTROLS,
    SQL_CLASSIFIED,
    SQL_CLEAN_LISTINGS,
    SQL_CLEAN_VENUES,
    SQL_CURRENT,
    SQL_MODEL_FRAME,
    Pipeline,
)


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing id: its snapshot with the greatest scrape id, unchanged."""
    return Pipeline(spark, tables_dir).current_listings


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listing table (see ``operators.cleaning``)."""
    return Pipeline(spark, tables_dir).clean_listings


def quarantine_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings that cleaning rejects, with the first rule each fails."""
    return Pipeline(spark, tables_dir).quarantine


def clean_venues(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """The target city's food businesses, classified, one row per business."""
    p = Pipeline(spark, tables_dir) if city is None else Pipeline(spark, tables_dir, city=city)
    return p.clean_venues


def venue_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business of every city with its cuisine, food type and final category."""
    return Pipeline(spark, tables_dir).venue_categories.drop("categories")


def room_type_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room-type values among listings that pass cleaning, with counts."""
    p = Pipeline(spark, tables_dir)
    return (
        p.current_for_cleaning.where(cleaning.passes_cleaning())
        .where(F.col("room_type").isNotNull())
        .groupBy("room_type")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings with their neighbour measures, complete rows only."""
    return Pipeline(spark, tables_dir).model_frame


def model_frame_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` model-frame rows with the smallest ids (a top-n, not a sort)."""
    return Pipeline(spark, tables_dir, materialise=False).model_frame.orderBy("id").limit(n)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of preparation, from raw inputs to the model frame."""
    p = Pipeline(spark, tables_dir, materialise=False)
    raw_l = p.inputs.listings_raw
    with_rating = p.listings_with_nearby.where(
        F.col("price").isNotNull() & F.col("avg_rating_nearby").isNotNull()
    )
    stages = [
        ("raw_listings", raw_l),
        ("current_listings", raw_l.select("id").distinct()),
        ("clean_listings", p.clean_listings),
        ("raw_venues", p.inputs.venues_raw),
        ("clean_venues", p.clean_venues),
        ("listings_with_rating", with_rating),
        ("model_frame", p.model_frame),
    ]
    counted = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        for name, df in stages
    ]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


def imputed_controls(spark: SparkSession, tables_dir: str, exact: bool = True) -> DataFrame:
    """Cleaned listings' size controls with NULLs filled by each column's median."""
    p = Pipeline(spark, tables_dir)
    base = p.clean_listings.select("id", *CONTROLS)
    filled = aggregates.fill_with_medians(base, CONTROLS, exact=exact)
    return filled.select("id", "accommodates", "bedrooms", "bathrooms")


def approx_controls_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``imputed_controls`` with approximate medians for very large columns."""
    return imputed_controls(spark, tables_dir, exact=False)


def unknown_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings whose (market, neighbourhood) pair is not in the list."""
    p = Pipeline(spark, tables_dir)
    listed = p.inputs.neighbourhoods.select(
        F.col("market"), F.col("neighbourhood").alias("neighbourhood_cleansed")
    ).distinct()
    current = cleaning.latest_rows(
        p.inputs.listings_raw, columns=["id", "scrape_id", "market", "neighbourhood_cleansed"]
    )
    return current.join(listed, ["market", "neighbourhood_cleansed"], "left_anti").select(
        "id", "market", "neighbourhood_cleansed"
    )


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the raw inputs that occur in more than one row.

    Distinct complete rows are counted with a hash of every column and of which
    columns are NULL, so the check shuffles fixed-width values rather than whole
    rows.
    """
    p = Pipeline(spark, tables_dir)

    def report(df: DataFrame, table: str, key_value) -> DataFrame:
        row_hash = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
        return (
            df.select(key_value.alias("key_value"), row_hash.alias("_h"))
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_h").alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("source_table"), "key_value", "row_count", "distinct_rows")
        )

    listings = report(
        p.inputs.listings_raw,
        "listings_raw",
        F.concat_ws(":", F.col("id").cast("string"), F.col("scrape_id").cast("string")),
    )
    venues = report(p.inputs.venues_raw, "venues_raw", F.col("business_id"))
    return listings.unionByName(venues)


def scrape_coverage(spark: SparkSession, tables_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per market and scrape: rows, distinct listings, repeats and late arrivals."""
    raw = Pipeline(spark, tables_dir).inputs.listings_raw
    late = X.arrived_after_days("last_scraped", "ingested_at", late_after_days)
    per_key = raw.groupBy("market", "scrape_id", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(late, 1).otherwise(0)).alias("_late"),
        F.min("last_scraped").alias("_first"),
    )
    return per_key.groupBy("market", "scrape_id").agg(
        F.min("_first").alias("last_scraped"),
        F.sum("_rows").cast("long").alias("rows"),
        F.count("id").alias("distinct_ids"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("_late").cast("long").alias("late_rows"),
    )


def price_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current listings' raw prices fare under parsing, per market."""
    p = Pipeline(spark, tables_dir)
    current = cleaning.latest_rows(p.inputs.listings_raw, columns=["id", "scrape_id", "market", "price"])
    number = X.price_number("price")
    outcome = (
        F.when(F.col("price").isNull(), F.lit("null"))
        .when(F.col("price").isin(list(X.PRICE_SENTINELS)), F.lit("sentinel"))
        .when(number.isNull(), F.lit("unparsable"))
        .when(number != F.floor(number), F.lit("fractional"))
        .otherwise(F.lit("whole"))
    )
    return (
        current.withColumn("outcome", outcome)
        .groupBy("market", "outcome")
        .agg(F.count(F.lit(1)).alias("listings"), F.min("price").alias("example"))
    )


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many businesses each keyword rule labels."""
    p = Pipeline(spark, tables_dir)
    labelled = cleaning.venue_category_rows(p.inputs.venues_raw, p.rules, keep_rule_ids=True)
    credited = labelled.select(F.coalesce("cuisine_rule_id", "food_rule_id").alias("rule_id")).where(
        F.col("rule_id").isNotNull()
    )
    hits = credited.groupBy("rule_id").agg(F.count(F.lit(1)).alias("venues"))
    return (
        p.inputs.category_rules.join(hits, "rule_id", "left")
        .select("rule_id", "tier", "keyword", "label", F.coalesce("venues", F.lit(0)).cast("long").alias("venues"))
    )


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, venue rows the exact city match misses through case or spacing."""
    p = Pipeline(spark, tables_dir)
    markets = p.inputs.neighbourhoods.select("market").distinct()
    norm = F.lower(X.strip_white_space(F.col("city")))
    per_city = (
        p.inputs.venues_raw.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_norm", norm)
    )
    joined = markets.join(per_city, F.lower(markets["market"]) == per_city["_norm"], "left")
    exact = F.col("city") == F.col("market")
    variant = F.col("city").isNotNull() & ~exact
    return joined.groupBy("market").agg(
        F.coalesce(F.sum(F.when(exact, F.col("_rows"))), F.lit(0)).cast("long").alias("exact_rows"),
        F.coalesce(F.sum(F.when(variant, F.col("_rows"))), F.lit(0)).cast("long").alias("variant_rows"),
        F.array_sort(F.collect_list(F.when(variant, F.col("city")))).alias("variant_values"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating each job's result independently, for tests.

CURRENT_LISTINGS_SQL = f"WITH {SQL_CURRENT} SELECT * FROM current"

CLEAN_LISTINGS_SQL = f"WITH {SQL_CLEAN_LISTINGS} SELECT * EXCLUDE (market) FROM clean_listings"

CLEAN_VENUES_SQL = f"WITH {SQL_CLEAN_VENUES} SELECT * FROM clean_venues"

VENUE_CATEGORIES_SQL = f"""
WITH venue_base AS (SELECT DISTINCT ON (business_id) business_id, city, categories FROM venues_raw),
{SQL_CLASSIFIED}
SELECT business_id, city, cuisine_country, food_type, final_category FROM venue_labels"""

QUARANTINE_LISTINGS_SQL = f"""
WITH {SQL_CURRENT},
judged AS (
  SELECT id, scrape_id, market,
    CASE WHEN price IS NULL OR price IN ('NA', '') THEN 'price_missing'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'coordinates_missing'
         WHEN host_is_superhost IS NULL OR host_is_superhost NOT IN ('t', 'f')
           OR host_identity_verified IS NULL OR host_identity_verified NOT IN ('t', 'f') THEN 'host_flag_invalid'
    END AS reason
  FROM current
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

ROOM_TYPE_LEVELS_SQL = f"""
WITH {SQL_CURRENT}
SELECT room_type, count(*) AS listing_count FROM current
WHERE price IS NOT NULL AND price NOT IN ('NA', '') AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND host_is_superhost IN ('t', 'f') AND host_identity_verified IN ('t', 'f') AND room_type IS NOT NULL
GROUP BY room_type"""

MODEL_FRAME_SQL = f"WITH {SQL_MODEL_FRAME} SELECT * FROM model_frame"

MODEL_FRAME_PREVIEW_SQL = f"WITH {SQL_MODEL_FRAME} SELECT * FROM model_frame ORDER BY id LIMIT 20"

STAGE_ROW_COUNTS_SQL = f"""
WITH {SQL_MODEL_FRAME}
SELECT 'raw_listings' AS stage, (SELECT count(*) FROM listings_raw) AS row_count
UNION ALL SELECT 'current_listings', (SELECT count(DISTINCT id) FROM listings_raw)
UNION ALL SELECT 'clean_listings', (SELECT count(*) FROM clean_listings)
UNION ALL SELECT 'raw_venues', (SELECT count(*) FROM venues_raw)
UNION ALL SELECT 'clean_venues', (SELECT count(*) FROM clean_venues)
UNION ALL SELECT 'listings_with_rating', (SELECT count(*) FROM with_nearby WHERE price IS NOT NULL AND avg_rating_nearby IS NOT NULL)
UNION ALL SELECT 'model_frame', (SELECT count(*) FROM model_frame)"""

IMPUTED_CONTROLS_SQL = f"""
WITH {SQL_CLEAN_LISTINGS},
med AS (SELECT median(accommodates) AS a, median(bedrooms) AS b, median(bathrooms) AS c FROM clean_listings)
SELECT id, CAST(coalesce(accommodates, a) AS DOUBLE) AS accommodates, CAST(coalesce(bedrooms, b) AS DOUBLE) AS bedrooms,
       CAST(coalesce(bathrooms, c) AS DOUBLE) AS bathrooms
FROM clean_listings, med"""

UNKNOWN_NEIGHBOURHOODS_SQL = f"""
WITH {SQL_CURRENT}
SELECT c.id, c.market, c.neighbourhood_cleansed FROM current c
WHERE NOT EXISTS (SELECT 1 FROM neighbourhoods n WHERE n.market = c.market AND n.neighbourhood = c.neighbourhood_cleansed)"""

DUPLICATE_KEYS_SQL = """
WITH lk AS (
  SELECT CAST(id AS VARCHAR) || ':' || CAST(scrape_id AS VARCHAR) AS key_value, count(*) AS row_count
  FROM listings_raw GROUP BY id, scrape_id HAVING count(*) > 1
), ld AS (
  SELECT CAST(id AS VARCHAR) || ':' || CAST(scrape_id AS VARCHAR) AS key_value, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM listings_raw) GROUP BY id, scrape_id
), vk AS (
  SELECT business_id AS key_value, count(*) AS row_count FROM venues_raw GROUP BY business_id HAVING count(*) > 1
), vd AS (
  SELECT business_id AS key_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM venues_raw) GROUP BY business_id
)
SELECT 'listings_raw' AS source_table, lk.key_value, lk.row_count, ld.distinct_rows FROM lk JOIN ld USING (key_value)
UNION ALL
SELECT 'venues_raw', vk.key_value, vk.row_count, vd.distinct_rows FROM vk JOIN vd USING (key_value)"""

SCRAPE_COVERAGE_SQL = """
SELECT market, scrape_id, min(last_scraped) AS last_scraped, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) - count(DISTINCT id) AS repeated_rows,
  CAST(sum(CASE WHEN epoch_us(ingested_at) > (CAST(last_scraped - DATE '1970-01-01' AS BIGINT) + 7) * 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM listings_raw GROUP BY market, scrape_id"""

PRICE_PARSE_AUDIT_SQL = f"""
WITH {SQL_CURRENT},
parsed AS (
  SELECT market, price, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,18)) AS num FROM current
),
judged AS (
  SELECT market, price,
    CASE WHEN price IS NULL THEN 'null' WHEN price IN ('NA', '') THEN 'sentinel' WHEN num IS NULL THEN 'unparsable'
         WHEN num <> floor(num) THEN 'fractional' ELSE 'whole' END AS outcome
  FROM parsed
)
SELECT market, outcome, count(*) AS listings, min(price COLLATE "binary") AS example FROM judged GROUP BY market, outcome"""

RULE_HIT_COUNTS_SQL = f"""
WITH venue_base AS (SELECT DISTINCT ON (business_id) business_id, city, categories FROM venues_raw),
{SQL_CLASSIFIED},
hits AS (SELECT credited_rule AS rule_id, count(*) AS venues FROM venue_labels WHERE credited_rule IS NOT NULL GROUP BY 1)
SELECT r.rule_id, r.tier, r.keyword, r.label, coalesce(h.venues, 0) AS venues
FROM category_rules r LEFT JOIN hits h USING (rule_id)"""

CITY_NAME_VARIANTS_SQL = """
WITH markets AS (SELECT DISTINCT market FROM neighbourhoods),
v AS (SELECT city, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS norm FROM venues_raw WHERE city IS NOT NULL)
SELECT m.market,
  count(CASE WHEN v.city = m.market THEN 1 END) AS exact_rows,
  count(CASE WHEN v.city <> m.market THEN 1 END) AS variant_rows,
  coalesce(list_sort(list_distinct(list(CASE WHEN v.city <> m.market THEN v.city END))), []) AS variant_values
FROM markets m LEFT JOIN v ON v.norm = lower(m.market)
GROUP BY m.market"""
