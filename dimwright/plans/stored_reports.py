"""All catalogue reports over one committed build of the phone star, as a single table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.plans import catalogue
from dimwright.plans.star import DIMENSION_TABLES, join_star

# Each report over fact rows, with the star columns it reads: only the dimensions holding them are joined.
FACT_REPORTS = {
    catalogue.brand_summary: ["brand_name", "price"],
    catalogue.top_rated_phones: ["model_name", "brand_name", "avg_rating", "price"],
    catalogue.price_by_brand_os: ["brand_name", "os", "price"],
    catalogue.brand_speed_bins: ["brand_name", "processor_speed"],
    catalogue.ram_brand_summary: ["ram_capacity", "brand_name", "price"],
    catalogue.fastest_charging: ["model_name", "brand_name", "fast_charging_available", "fast_charging", "price"],
    catalogue.rating_by_brand_5g: ["brand_name", "is_5G", "avg_rating"],
    catalogue.speed_price_correlation: ["brand_name", "processor_speed", "price"],
    catalogue.performance_per_price: [
        "brand_name", "avg_rating", "processor_speed", "ram_capacity", "battery_capacity", "price",
    ],
    catalogue.battery_by_os: ["os", "battery_capacity", "fast_charging_available"],
}
DISPLAY_REPORTS = [catalogue.popular_refresh_rate, catalogue.popular_screen_size, catalogue.popular_resolution]

REPORT_COLUMNS = [
    "report", "brand_name", "model_name", "os", "is_5G", "ram_capacity", "processor_speed_bin", "refresh_rate",
    "screen_size", "resolution", "total_models", "model_count", "feature_count", "average_price", "average_rating",
    "price_speed_correlation", "avg_price_performance_ratio", "average_battery_capacity", "fast_charging_support_pct",
    "avg_rating", "fast_charging", "composite_score", "price", "value_score",
]


def stored_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row of each catalogue report; columns a report lacks are null.

    ``tables`` are the nine tables of one build (see
    :func:`dimwright.plans.warehouse.open_warehouse`).
    """
    sizes = {t: tables[t].count() for t in DIMENSION_TABLES}
    star = lambda columns: join_star(tables, columns=columns, sizes=sizes)
    reports = {report.__name__: report(star(columns)) for report, columns in FACT_REPORTS.items()}
    reports |= {report.__name__: report(tables["dim_display"]) for report in DISPLAY_REPORTS}
    scored = list(catalogue.SCORED_FEATURES)
    reports["composite_ranking"] = catalogue.composite_ranking(
        star(["model_name", "brand_name", "price", *scored]), bounds=star(scored)
    )
    named = [
        df.withColumnsRenamed({"Total_Models": "total_models", "Average_Price": "average_price"})
        .withColumn("report", F.lit(name))
        for name, df in reports.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*REPORT_COLUMNS)
