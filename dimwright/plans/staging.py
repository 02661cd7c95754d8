"""Reports on the raw staging feed: repeats, incomplete rows, price variants, spellings.

All of them start from one aggregate over the feed, in which a row or group
repeated in a third of the feed costs one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimwright.functions.columns import all_present, fold_text, null_count, trim_text
from dimwright.operators.aggregates import first_per_key, group_rows
from dimwright.operators.joins import broadcast_if_small
from dimwright.plans.star import distinct_staging_rows, staging_violations
from dimwright.sources.tables import ATTRIBUTE_COLUMNS, STAGING_COLUMNS


def staging_duplicates(staging: DataFrame) -> DataFrame:
    """Staging rows delivered more than once (all 22 columns equal), with their copies."""
    return distinct_staging_rows(staging).where(F.col("copies") >= 2)


def _not_null_sql(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


_ALL = ", ".join(STAGING_COLUMNS)

STAGING_DUPLICATES_SQL = f"""SELECT {_ALL}, COUNT(*) AS copies FROM smartphones
GROUP BY ALL HAVING COUNT(*) >= 2"""


def incomplete_phones(staging: DataFrame) -> DataFrame:
    """Distinct staging rows with a missing attribute, which get no fact row.

    ``copies`` counts the staging rows equal to it, ``missing`` its null
    attributes (1 to 19).
    """
    return (
        distinct_staging_rows(staging)
        .where(~all_present(ATTRIBUTE_COLUMNS))
        .withColumn("missing", null_count(ATTRIBUTE_COLUMNS))
    )


INCOMPLETE_PHONES_SQL = f"""SELECT {_ALL}, COUNT(*) AS copies,
  CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in ATTRIBUTE_COLUMNS)} AS INTEGER) AS missing
FROM smartphones WHERE NOT ({_not_null_sql(ATTRIBUTE_COLUMNS)})
GROUP BY {_ALL}"""

LISTING_COLUMNS = [c for c in STAGING_COLUMNS if c != "price"]


def lowest_price_listings(staging: DataFrame) -> DataFrame:
    """Listings that differ only in price collapsed to one, keeping the lowest price."""
    return group_rows(staging, LISTING_COLUMNS, F.min("price").alias("price"), F.count(F.lit(1)).alias("listings"))


LOWEST_PRICE_LISTINGS_SQL = f"""SELECT {', '.join(LISTING_COLUMNS)}, MIN(price) AS price, COUNT(*) AS listings
FROM smartphones GROUP BY {', '.join(LISTING_COLUMNS)}"""


def brand_spelling_variants(staging: DataFrame) -> DataFrame:
    """Brand names that differ only by case, surrounding white space or accents.

    The feed is first reduced to its distinct raw names with their row
    counts; only those few values pass through the Python folding function.
    """
    raw = staging.where(F.col("brand_name").isNotNull()).groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        raw.withColumn("folded_name", fold_text(F.col("brand_name")))
        .groupBy("folded_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("staging_rows"))
        .where(F.col("spellings") >= 2)
    )


CONFORMED_COLUMNS = ("brand_name", "processor_brand", "os")


def _common_spellings(staging: DataFrame, column: str) -> DataFrame:
    """Each raw value of a column with the commonest spelling among those that fold to the same text."""
    raw = staging.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    raw = raw.select(F.col(column).alias("_raw"), "_rows", trim_text(column).alias("_trimmed"), fold_text(column).alias("_name"))
    counted = raw.withColumn("_rows", F.sum("_rows").over(Window.partitionBy("_name", "_trimmed")))
    common = F.first("_trimmed").over(Window.partitionBy("_name").orderBy(F.col("_rows").desc(), "_trimmed"))
    return counted.select("_raw", common.alias("_common"))


def conform_names(staging: DataFrame, columns: tuple[str, ...] = CONFORMED_COLUMNS) -> DataFrame:
    """Every staging row with one spelling per brand, chip maker and operating system.

    Names that differ only by case, surrounding white space or accents take
    the trimmed spelling that most rows have, the first in order among equals.
    Nulls stay; conforming the result again changes nothing.
    """
    out = staging
    for c in columns:
        spellings = broadcast_if_small(_common_spellings(staging, c))
        out = out.join(spellings, F.col(c) == F.col("_raw"), "left").withColumn(c, F.col("_common")).drop("_raw", "_common")
    return out.select(*staging.columns)


def staging_check(staging: DataFrame) -> DataFrame:
    """Staging rows that would make the warehouse load fail, counted per rule."""
    return staging_violations(staging)


STAGING_CHECK_SQL = """SELECT rule, violations FROM (
  SELECT 'null_brand_name' AS rule, COUNT(*) FILTER (WHERE brand_name IS NULL) AS violations FROM smartphones
  UNION ALL SELECT 'null_os', COUNT(*) FILTER (WHERE os IS NULL) FROM smartphones
  UNION ALL SELECT 'long_brand_name', COUNT(*) FILTER (WHERE length(brand_name) > 100) FROM smartphones
  UNION ALL SELECT 'long_model', COUNT(*) FILTER (WHERE length(model) > 100) FROM smartphones
  UNION ALL SELECT 'long_processor_brand', COUNT(*) FILTER (WHERE length(processor_brand) > 100) FROM smartphones
  UNION ALL SELECT 'long_os', COUNT(*) FILTER (WHERE length(os) > 100) FROM smartphones
) WHERE violations > 0"""


def one_listing_per_model(
    staging: DataFrame, keys: Sequence[str] = ("brand_name", "model"), order: Sequence[str] = ("price",)
) -> DataFrame:
    """One complete listing for each phone model, the cheapest; listings without a price come last."""
    return first_per_key(staging, keys, order)


ONE_LISTING_PER_MODEL_SQL = """SELECT * FROM smartphones QUALIFY ROW_NUMBER() OVER (PARTITION BY brand_name, model
  ORDER BY price NULLS LAST, avg_rating NULLS LAST, five_g_or_not NULLS LAST, processor_brand NULLS LAST,
    num_cores NULLS LAST, processor_speed NULLS LAST, battery_capacity NULLS LAST, fast_charging_available NULLS LAST,
    fast_charging NULLS LAST, ram_capacity NULLS LAST, internal_memory NULLS LAST, screen_size NULLS LAST,
    refresh_rate NULLS LAST, num_rear_cameras NULLS LAST, os NULLS LAST, primary_camera_rear NULLS LAST,
    primary_camera_front NULLS LAST, extended_memory_available NULLS LAST, resolution_height NULLS LAST,
    resolution_width NULLS LAST) = 1"""
