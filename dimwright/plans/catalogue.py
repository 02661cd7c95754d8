"""Phone-catalogue reports over the denormalized star.

Every report takes ``rows``: one row per fact row with its natural attribute
values (see :func:`dimwright.plans.star.fact_rows`, or
:func:`dimwright.plans.warehouse.warehouse_rows` for a stored build).  The
display reports take the display members instead.  Each report has a DuckDB
reference query beside it, written over a ``smartphones`` view.

Means are doubles over non-null values; integer and decimal means use exact
sums, so results do not depend on partitioning.  Text compares exactly.
Top-k reports sort ahead of the limit, which Spark runs as a per-partition
top-k followed by a merge, never a full sort.  Those with ``repeats`` also take
the complete staging rows as they are: only rows that can reach the top are
then de-duplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimwright.functions.columns import bin_values, concat_label, decimal_mean, exact_mean, safe_ratio
from dimwright.operators.aggregates import correlation, leading_rows, most_frequent
from dimwright.operators.scaling import extrema, min_max_scaled
from dimwright.plans.star import STAR_ROWS_SQL

_FACT = f"WITH fact AS ({STAR_ROWS_SQL})"


def _mean_sql(col: str) -> str:
    return f"CAST(SUM({col}) AS DOUBLE) / COUNT({col})"


def _rating_mean_sql(col: str = "avg_rating") -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,10))) AS DOUBLE) / COUNT({col})"


def brand_summary(rows: DataFrame) -> DataFrame:
    """Fact rows and mean price per brand, largest count first."""
    return (
        rows.groupBy("brand_name")
        .agg(F.count(F.lit(1)).alias("Total_Models"), exact_mean("price").alias("Average_Price"))
        .orderBy(F.col("Total_Models").desc(), F.col("brand_name").asc_nulls_first())
    )


BRAND_SUMMARY_SQL = f"""{_FACT}
SELECT brand_name, COUNT(*) AS "Total_Models", {_mean_sql('price')} AS "Average_Price"
FROM fact GROUP BY brand_name ORDER BY "Total_Models" DESC, brand_name"""


def top_rated_phones(rows: DataFrame, k: int = 5, repeats: bool = False) -> DataFrame:
    """The k highest-rated phones, higher price first among equal ratings."""
    if repeats:
        rows = leading_rows(rows, F.struct("avg_rating", "price"), k)
    return rows.select("model_name", "brand_name", "avg_rating", "price").orderBy(
        F.col("avg_rating").desc_nulls_last(),
        F.col("price").desc_nulls_last(),
        F.col("model_name").asc_nulls_first(),
        F.col("brand_name").asc_nulls_first(),
    ).limit(k)


TOP_RATED_PHONES_SQL = f"""{_FACT}
SELECT model_name, brand_name, avg_rating, price FROM fact
ORDER BY avg_rating DESC NULLS LAST, price DESC NULLS LAST, model_name NULLS FIRST, brand_name NULLS FIRST
LIMIT 5"""


def price_by_brand_os(rows: DataFrame) -> DataFrame:
    """Mean price for each brand and operating system, sorted by both."""
    return (
        rows.groupBy("brand_name", "os")
        .agg(exact_mean("price").alias("average_price"))
        .orderBy(F.col("brand_name").asc_nulls_first(), F.col("os").asc_nulls_first())
    )


PRICE_BY_BRAND_OS_SQL = f"""{_FACT}
SELECT brand_name, os, {_mean_sql('price')} AS average_price
FROM fact GROUP BY brand_name, os ORDER BY brand_name NULLS FIRST, os NULLS FIRST"""

# Processor-speed bands: edges in GHz and the labels of the three bands.
SPEED_EDGES = (2.0, 2.5)
SPEED_LABELS = ("< 2.0 GHz", "2.0-2.5 GHz", "> 2.5 GHz")


def brand_speed_bins(rows: DataFrame, edges=SPEED_EDGES, labels=SPEED_LABELS) -> DataFrame:
    """Fact rows per brand and processor-speed band; exactly the top edge goes to the top band."""
    return (
        rows.groupBy("brand_name", bin_values("processor_speed", edges, labels).alias("processor_speed_bin"))
        .agg(F.count(F.lit(1)).alias("model_count"))
        .orderBy(F.col("brand_name").asc_nulls_first(), F.col("model_count").desc(), "processor_speed_bin")
    )


BRAND_SPEED_BINS_SQL = f"""{_FACT}
SELECT brand_name,
  CASE WHEN processor_speed < 2.0 THEN '< 2.0 GHz'
       WHEN processor_speed < 2.5 THEN '2.0-2.5 GHz'
       ELSE '> 2.5 GHz' END AS processor_speed_bin,
  COUNT(*) AS model_count
FROM fact GROUP BY 1, 2 ORDER BY brand_name NULLS FIRST, model_count DESC, processor_speed_bin"""


def ram_brand_summary(rows: DataFrame) -> DataFrame:
    """Fact rows and mean price per RAM size and brand."""
    return (
        rows.groupBy("ram_capacity", "brand_name")
        .agg(F.count(F.lit(1)).alias("total_models"), exact_mean("price").alias("average_price"))
        .orderBy(F.col("ram_capacity").asc_nulls_first(), F.col("total_models").desc(), "brand_name")
    )


RAM_BRAND_SUMMARY_SQL = f"""{_FACT}
SELECT ram_capacity, brand_name, COUNT(*) AS total_models, {_mean_sql('price')} AS average_price
FROM fact GROUP BY ram_capacity, brand_name ORDER BY ram_capacity NULLS FIRST, total_models DESC, brand_name"""


def fastest_charging(rows: DataFrame, k: int = 3, repeats: bool = False) -> DataFrame:
    """The k phones with the highest charging power among those that support fast charging."""
    rows = rows.where(F.col("fast_charging_available") == 1)
    if repeats:
        rows = leading_rows(rows, F.struct("fast_charging"), k)
    return (
        rows.select("model_name", "brand_name", "fast_charging", "price")
        .orderBy(
            F.col("fast_charging").desc_nulls_last(),
            F.col("model_name").asc_nulls_first(),
            F.col("brand_name").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
        )
        .limit(k)
    )


FASTEST_CHARGING_SQL = f"""{_FACT}
SELECT model_name, brand_name, fast_charging, price FROM fact WHERE fast_charging_available = 1
ORDER BY fast_charging DESC NULLS LAST, model_name NULLS FIRST, brand_name NULLS FIRST, price NULLS FIRST
LIMIT 3"""


def rating_by_brand_5g(rows: DataFrame) -> DataFrame:
    """Mean rating per brand and 5G flag (a null flag is its own group)."""
    return (
        rows.groupBy("brand_name", "is_5G")
        .agg(decimal_mean("avg_rating").alias("average_rating"))
        .orderBy(F.col("brand_name").asc_nulls_first(), F.col("is_5G").asc_nulls_first())
    )


RATING_BY_BRAND_5G_SQL = f"""{_FACT}
SELECT brand_name, "is_5G", {_rating_mean_sql()} AS average_rating
FROM fact GROUP BY brand_name, "is_5G" ORDER BY brand_name NULLS FIRST, "is_5G" NULLS FIRST"""


def speed_price_correlation(rows: DataFrame, more_than: int = 20) -> DataFrame:
    """Pearson correlation of speed and price per brand with more than ``more_than`` fact rows."""
    return (
        rows.groupBy("brand_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            correlation("processor_speed", "price").alias("price_speed_correlation"),
        )
        .where(F.col("_n") > more_than)
        .drop("_n")
        .orderBy(F.col("price_speed_correlation").desc_nulls_last(), F.col("brand_name").asc_nulls_first())
    )


SPEED_PRICE_CORRELATION_SQL = f"""{_FACT}
SELECT brand_name,
  regr_sxy(price, processor_speed)
    / NULLIF(sqrt(regr_sxx(price, processor_speed) * regr_syy(price, processor_speed)), 0)
    AS price_speed_correlation
FROM fact GROUP BY brand_name HAVING COUNT(*) > 20
ORDER BY price_speed_correlation DESC NULLS LAST, brand_name"""


def performance_ratio() -> F.Column:
    """(1.5 x rating + 5 x speed + 2 x RAM + battery / 100) / price; null on a zero or null price."""
    score = (
        F.lit(1.5) * F.col("avg_rating")
        + F.lit(5) * F.col("processor_speed")
        + F.lit(2) * F.col("ram_capacity")
        + F.col("battery_capacity") / F.lit(100)
    )
    return safe_ratio(score, F.col("price"))


def performance_per_price(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest mean performance per unit of price."""
    return (
        rows.groupBy("brand_name")
        .agg(F.avg(performance_ratio()).alias("avg_price_performance_ratio"))
        .orderBy(F.col("avg_price_performance_ratio").desc_nulls_last(), F.col("brand_name").asc_nulls_first())
        .limit(k)
    )


PERFORMANCE_PER_PRICE_SQL = f"""{_FACT}
SELECT brand_name,
  AVG((1.5 * avg_rating + 5 * processor_speed + 2 * ram_capacity + battery_capacity / 100)
      / CAST(NULLIF(price, 0) AS DOUBLE)) AS avg_price_performance_ratio
FROM fact GROUP BY brand_name
ORDER BY avg_price_performance_ratio DESC NULLS LAST, brand_name NULLS FIRST LIMIT 10"""

DISPLAY_COLUMNS = ["screen_size", "refresh_rate", "resolution_height", "resolution_width"]


def display_members(staging: DataFrame) -> DataFrame:
    """Distinct display configurations among all staging rows, nulls equal (the display dimension)."""
    return staging.select(*DISPLAY_COLUMNS).distinct()


_DISPLAY = f"WITH display AS (SELECT DISTINCT {', '.join(DISPLAY_COLUMNS)} FROM smartphones)"


def popular_refresh_rate(displays: DataFrame) -> DataFrame:
    """The refresh rate held by the most display configurations, and that count."""
    return most_frequent(displays, "refresh_rate", "refresh_rate", "feature_count")


POPULAR_REFRESH_RATE_SQL = f"""{_DISPLAY}
SELECT refresh_rate, COUNT(*) AS feature_count FROM display GROUP BY refresh_rate
ORDER BY feature_count DESC, refresh_rate NULLS FIRST LIMIT 1"""


def popular_screen_size(displays: DataFrame) -> DataFrame:
    """The screen size held by the most display configurations, and that count."""
    return most_frequent(displays, "screen_size", "screen_size", "feature_count")


POPULAR_SCREEN_SIZE_SQL = f"""{_DISPLAY}
SELECT screen_size, COUNT(*) AS feature_count FROM display GROUP BY screen_size
ORDER BY feature_count DESC, screen_size NULLS FIRST LIMIT 1"""


def popular_resolution(displays: DataFrame) -> DataFrame:
    """The '<height>x<width>' label held by the most display configurations."""
    label = concat_label(["resolution_height", "resolution_width"], "x")
    return most_frequent(displays, label, "resolution", "feature_count")


POPULAR_RESOLUTION_SQL = f"""{_DISPLAY}
SELECT CAST(resolution_height AS VARCHAR) || 'x' || CAST(resolution_width AS VARCHAR) AS resolution,
  COUNT(*) AS feature_count FROM display GROUP BY 1
ORDER BY feature_count DESC, resolution NULLS FIRST LIMIT 1"""


def battery_by_os(rows: DataFrame) -> DataFrame:
    """Mean battery capacity and percentage of fact rows with fast charging, per OS."""
    return rows.groupBy("os").agg(
        exact_mean("battery_capacity").alias("average_battery_capacity"),
        (exact_mean("fast_charging_available") * 100).alias("fast_charging_support_pct"),
    )


BATTERY_BY_OS_SQL = f"""{_FACT}
SELECT os, {_mean_sql('battery_capacity')} AS average_battery_capacity,
  ({_mean_sql('fast_charging_available')}) * 100 AS fast_charging_support_pct
FROM fact GROUP BY os"""


def brand_scorecard(rows: DataFrame) -> DataFrame:
    """One row per brand: fact rows, mean price and rating, 5G and fast-charging shares."""
    return rows.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        exact_mean("price").alias("average_price"),
        decimal_mean("avg_rating").alias("average_rating"),
        (exact_mean("is_5G") * 100).alias("pct_5g"),
        (exact_mean("fast_charging_available") * 100).alias("pct_fast_charging"),
    )


BRAND_SCORECARD_SQL = f"""{_FACT}
SELECT brand_name, COUNT(*) AS fact_rows, {_mean_sql('price')} AS average_price,
  {_rating_mean_sql()} AS average_rating,
  ({_mean_sql('"is_5G"')}) * 100 AS pct_5g,
  ({_mean_sql('fast_charging_available')}) * 100 AS pct_fast_charging
FROM fact GROUP BY brand_name"""

# The six scored features and the names of their scaled copies.
SCORED_FEATURES = {
    "avg_rating": "norm_rating",
    "processor_speed": "norm_speed",
    "ram_capacity": "norm_ram",
    "battery_capacity": "norm_battery",
    "primary_camera_rear": "norm_camera",
    "refresh_rate": "norm_refresh",
}


def feature_extrema(rows: DataFrame) -> DataFrame:
    """One row: table-wide min and max of the six scored features.

    Repeats do not change the result, so ``rows`` may be the complete staging
    rows without de-duplication.
    """
    return extrema(rows, list(SCORED_FEATURES))


FEATURE_EXTREMA_SQL = f"""{_FACT}
SELECT {', '.join(f'MIN({c}) AS min_{c}, MAX({c}) AS max_{c}' for c in SCORED_FEATURES)} FROM fact"""


def normalized_features(rows: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Every fact row with its six min-max scaled features, composite score and value score.

    The extrema are one aggregate attached as scalar subqueries, so the rows
    are never gathered into one partition.  ``bounds`` may supply the rows
    for that aggregate: any DataFrame holding the same rows, repeats
    allowed (such as the complete staging rows), since minimum and maximum
    ignore repeats; the de-duplicating shuffle then runs only once.
    """
    ext = extrema(rows if bounds is None else bounds, list(SCORED_FEATURES))
    scaled = {name: min_max_scaled(col, ext) for col, name in SCORED_FEATURES.items()}
    out = rows.select("model_name", "brand_name", "price", *[v.alias(k) for k, v in scaled.items()])
    out = out.withColumn("composite_score", reduce(Column.__add__, [F.col(n) for n in scaled]))
    return out.withColumn("value_score", safe_ratio(F.col("price"), F.col("composite_score")))


def _normalized_sql() -> str:
    scaled = ",\n  ".join(
        f"(CAST({c} AS DOUBLE) - (SELECT CAST(MIN({c}) AS DOUBLE) FROM fact)) / "
        f"NULLIF((SELECT CAST(MAX({c}) AS DOUBLE) FROM fact) - (SELECT CAST(MIN({c}) AS DOUBLE) FROM fact), 0) AS {n}"
        for c, n in SCORED_FEATURES.items()
    )
    total = " + ".join(SCORED_FEATURES.values())
    return f"""{_FACT},
scaled AS (SELECT model_name, brand_name, price,
  {scaled}
  FROM fact),
scored AS (SELECT *, {total} AS composite_score FROM scaled)
SELECT *, CAST(price AS DOUBLE) / NULLIF(composite_score, 0) AS value_score FROM scored"""


NORMALIZED_FEATURES_SQL = _normalized_sql()


def composite_ranking(
    rows: DataFrame, k: int = 5, bounds: DataFrame | None = None, repeats: bool = False
) -> DataFrame:
    """The k fact rows with the highest composite score, with price per score point."""
    if repeats:
        bounds = rows if bounds is None else bounds
        ext = extrema(bounds, list(SCORED_FEATURES))
        score = reduce(Column.__add__, [min_max_scaled(c, ext) for c in SCORED_FEATURES])
        rows = leading_rows(rows, F.struct(score), k)
    return (
        normalized_features(rows, bounds)
        .select("model_name", "brand_name", "composite_score", "price", "value_score")
        .orderBy(
            F.col("composite_score").desc_nulls_last(),
            F.col("model_name").asc_nulls_first(),
            F.col("brand_name").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
        )
        .limit(k)
    )


COMPOSITE_RANKING_SQL = f"""WITH n AS ({NORMALIZED_FEATURES_SQL})
SELECT model_name, brand_name, composite_score, price, value_score FROM n
ORDER BY composite_score DESC NULLS LAST, model_name NULLS FIRST, brand_name NULLS FIRST, price NULLS FIRST
LIMIT 5"""

# Binary logarithm of the distinct-count sketch's buckets.  This many keep
# small brands exact and large ones within a few percent.
MODELS_LG_BUCKETS = 14


def approx_models_per_brand(staging: DataFrame, lg_buckets: int = MODELS_LG_BUCKETS) -> DataFrame:
    """Estimated distinct model names per brand (a mergeable sketch) and exact staging rows."""
    return (
        staging.where(F.col("brand_name").isNotNull())
        .groupBy("brand_name")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("model", lg_buckets)).cast("double").alias("models_estimate"),
            F.count(F.lit(1)).alias("staging_rows"),
        )
    )


# Rank accuracy asked of the quantile sketch: positions within n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile fact price per brand, with the exact price count."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        rows.where(F.col("price").isNotNull())
        .groupBy("brand_name")
        .agg(q.alias("_q"), F.count("price").alias("prices"))
        .select(
            "brand_name",
            F.col("_q")[0].cast("int").alias("price_p50"),
            F.col("_q")[1].cast("int").alias("price_p90"),
            "prices",
        )
    )

# Price bands in whole currency units: edges and the labels of the three bands.
PRICE_EDGES = (15000, 30000)
PRICE_LABELS = ("budget", "mid-range", "premium")


def brand_price_bands(rows: DataFrame, edges=PRICE_EDGES, labels=PRICE_LABELS) -> DataFrame:
    """Fact rows and mean rating per brand and price band; a null price has a null band."""
    band = F.when(F.col("price").isNotNull(), bin_values("price", edges, labels))
    return (
        rows.groupBy("brand_name", band.alias("price_band"))
        .agg(F.count(F.lit(1)).alias("fact_rows"), decimal_mean("avg_rating").alias("average_rating"))
        .orderBy(F.col("brand_name").asc_nulls_first(), F.col("price_band").asc_nulls_first())
    )


BRAND_PRICE_BANDS_SQL = f"""{_FACT}
SELECT brand_name,
  CASE WHEN price IS NULL THEN NULL WHEN price < 15000 THEN 'budget'
       WHEN price < 30000 THEN 'mid-range' ELSE 'premium' END AS price_band,
  COUNT(*) AS fact_rows, {_rating_mean_sql()} AS average_rating
FROM fact GROUP BY 1, 2 ORDER BY brand_name NULLS FIRST, price_band NULLS FIRST"""


def model_price_spread(staging: DataFrame) -> DataFrame:
    """Per brand and model: listings, distinct prices, and the lowest and highest price.

    Shows how far the listed prices of one model drift across the feed
    (repeats counted as listings).  One partial aggregate; the distinct price
    count is exact.
    """
    return (
        staging.where(F.col("brand_name").isNotNull() & F.col("model").isNotNull())
        .groupBy("brand_name", "model")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )


MODEL_PRICE_SPREAD_SQL = """SELECT brand_name, model, COUNT(*) AS listings, COUNT(DISTINCT price) AS distinct_prices,
  MIN(price) AS lowest_price, MAX(price) AS highest_price
FROM smartphones WHERE brand_name IS NOT NULL AND model IS NOT NULL GROUP BY brand_name, model"""
