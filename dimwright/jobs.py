"""Job entry points: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder that holds the input tables as
``<name>.parquet`` (``smartphones``, ``employees``, ``departments``).  Jobs
that write keep their tables under :func:`dimwright.session.warehouse_root`:
the phone star in ``phone_mart/`` (a folder per input), the workforce tables in ``workforce/`` and
streams in ``streams/``.  Every job returns a DataFrame; nothing is collected
to the driver except single summary rows and row counts.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimwright.plans import catalogue, checks, pay, pricing, segments, staging, stored_reports, workforce, workforce_load
from dimwright.plans.star import WAREHOUSE_TABLES, complete_rows, fact_rows
from dimwright.plans.warehouse import open_warehouse, publish_star, warehouse_rows
from dimwright.session import warehouse_root
from dimwright.sources.names import name_tables
from dimwright.sources.store import TableStore, new_build_id
from dimwright.sources.tables import read_departments, read_employees, read_staging
from dimwright.streaming import ingest

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def phone_store(spark: SparkSession, source: str) -> TableStore:
    """The star built from one input folder; other folders have stores of their own."""
    return TableStore(spark, f"{warehouse_root(spark)}/phone_mart/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}")


def workforce_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{warehouse_root(spark)}/workforce")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(read_staging(spark, data_dir))


def _workforce(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_employees(spark, data_dir), read_departments(spark, data_dir)


# Catalogue reports over the fact rows -------------------------------------------------


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.brand_summary(_rows(spark, data_dir))


def top_rated_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.top_rated_phones(complete_rows(read_staging(spark, data_dir)), repeats=True)


def price_by_brand_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.price_by_brand_os(_rows(spark, data_dir))


def brand_speed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.brand_speed_bins(_rows(spark, data_dir))


def ram_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.ram_brand_summary(_rows(spark, data_dir))


def fastest_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.fastest_charging(complete_rows(read_staging(spark, data_dir)), repeats=True)


def rating_by_brand_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.rating_by_brand_5g(_rows(spark, data_dir))


def speed_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.speed_price_correlation(_rows(spark, data_dir))


def performance_per_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.performance_per_price(_rows(spark, data_dir))


def battery_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.battery_by_os(_rows(spark, data_dir))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.brand_scorecard(_rows(spark, data_dir))


def feature_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.feature_extrema(complete_rows(read_staging(spark, data_dir)))


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    staging_rows = read_staging(spark, data_dir)
    return catalogue.normalized_features(fact_rows(staging_rows), bounds=complete_rows(staging_rows))


def composite_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.composite_ranking(complete_rows(read_staging(spark, data_dir)), repeats=True)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.approx_price_quantiles(_rows(spark, data_dir))


def brand_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.brand_price_bands(_rows(spark, data_dir))


def model_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.model_price_spread(read_staging(spark, data_dir))


def popular_refresh_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.popular_refresh_rate(catalogue.display_members(read_staging(spark, data_dir)))


def popular_screen_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.popular_screen_size(catalogue.display_members(read_staging(spark, data_dir)))


def popular_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.popular_resolution(catalogue.display_members(read_staging(spark, data_dir)))


def approx_models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.approx_models_per_brand(read_staging(spark, data_dir))


def fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.fair_price(_rows(spark, data_dir))


def best_phone_per_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    staging_rows = read_staging(spark, data_dir)
    return pricing.best_phone_per_budget(fact_rows(staging_rows), bounds=complete_rows(staging_rows))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    staging_rows = read_staging(spark, data_dir)
    return segments.market_segments(fact_rows(staging_rows), bounds=complete_rows(staging_rows))


# Staging reports ----------------------------------------------------------------------


def staging_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staging_duplicates(read_staging(spark, data_dir))


def incomplete_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.incomplete_phones(read_staging(spark, data_dir))


def lowest_price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.lowest_price_listings(read_staging(spark, data_dir))


def one_listing_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.one_listing_per_model(read_staging(spark, data_dir))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.brand_spelling_variants(read_staging(spark, data_dir))


def staging_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staging_check(read_staging(spark, data_dir))


def conform_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings with one spelling per name to a new folder and return them.

    The folder holds them as ``smartphones.parquet``, so it can serve as the
    ``data_dir`` of the other jobs.
    """
    folder = f"{warehouse_root(spark)}/conformed/{new_build_id()}"
    staging.conform_names(read_staging(spark, data_dir)).write.parquet(f"{folder}/smartphones.parquet")
    return read_staging(spark, folder)


# Star-schema builds -------------------------------------------------------------------


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and commit all nine tables; returns their row counts."""
    return publish_star(read_staging(spark, data_dir), phone_store(spark, data_dir)).counts_frame(spark)


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and commit the eight dimensions; returns their row counts."""
    return publish_star(read_staging(spark, data_dir), phone_store(spark, data_dir), fact_table=None).counts_frame(spark)


def _dimension(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    result = publish_star(read_staging(spark, data_dir), phone_store(spark, data_dir), dimension_tables=[table], fact_table=None)
    return result.tables[table]


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_brand")


def dim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_model")


def dim_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_processor")


def dim_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_battery")


def dim_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_memory")


def dim_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_display")


def dim_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_camera")


def dim_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension(spark, data_dir, "dim_os")


def fact_smartphones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and return its fact table."""
    return publish_star(read_staging(spark, data_dir), phone_store(spark, data_dir)).tables["fact_smartphones"]


def fact_smartphones_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimensions and the fact table in which nulls match null members."""
    result = publish_star(
        read_staging(spark, data_dir), phone_store(spark, data_dir), fact_table="fact_smartphones_null_safe", null_safe=True
    )
    return result.tables["fact_smartphones_null_safe"]


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, then join its fact table back to the dimensions."""
    store = phone_store(spark, data_dir)
    publish_star(read_staging(spark, data_dir), store)
    return warehouse_rows(store)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and check its keys; a correct build returns no rows."""
    result = publish_star(read_staging(spark, data_dir), phone_store(spark, data_dir))
    return checks.star_integrity(result.tables)


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and count, per dimension, members no fact row uses."""
    result = publish_star(read_staging(spark, data_dir), phone_store(spark, data_dir))
    return checks.unused_members(result.tables)


def reports_over_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalogue reports over the newest committed build; builds the warehouse if there is none."""
    store = phone_store(spark, data_dir)
    try:
        tables = open_warehouse(store)
    except LookupError:
        publish_star(read_staging(spark, data_dir), store)
        tables = open_warehouse(store)
    return stored_reports.stored_reports(tables)


def publish_warehouse(spark: SparkSession, data_dir: str, database: str = "phones") -> DataFrame:
    """Name the nine tables of the newest build in a database; builds the warehouse if there is none.

    Returns table_name, column_names and row_count, read back by name.
    """
    store = phone_store(spark, data_dir)
    try:
        open_warehouse(store)
    except LookupError:
        publish_star(read_staging(spark, data_dir), store)
    named = name_tables(store, WAREHOUSE_TABLES, database)
    columns = lambda df: F.array(*[F.lit(c) for c in df.columns])
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), columns(df).alias("column_names"), "row_count")
        for name, df in named.items()
    ]
    return reduce(DataFrame.union, rows)


# Streams ------------------------------------------------------------------------------


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _staging_glob(data_dir: str) -> str:
    """Matches the table whether it is one file or a folder of part files; a file stream takes no plain file path."""
    return f"{data_dir}/{{smartphones.parquet}}"


def fact_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging table into an append-only fact-row table; return that table.

    A later run over the same ``data_dir`` reads only files that are new.
    """
    _use_rocksdb(spark)
    folder = ingest.stream_folder(warehouse_root(spark), "fact_rows", data_dir)
    stream = ingest.stream_staging(spark, _staging_glob(data_dir))
    query = ingest.stream_fact_rows(stream, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return ingest.read_fact_rows(spark, f"{folder}/table")


def brand_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging table into a running brand summary; return its newest snapshot."""
    _use_rocksdb(spark)
    folder = ingest.stream_folder(warehouse_root(spark), "brand_summary", data_dir)
    stream = ingest.stream_staging(spark, _staging_glob(data_dir))
    query = ingest.brand_summary_stream(stream, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return ingest.read_brand_summary(spark, f"{folder}/table")


# Workforce ----------------------------------------------------------------------------


def above_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.above_average_salary(read_employees(spark, data_dir))


def staffed_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.staffed_departments(*_workforce(spark, data_dir))


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.employee_directory(*_workforce(spark, data_dir))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_headcount(*_workforce(spark, data_dir))


def department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_salary_summary(*_workforce(spark, data_dir))


def department_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_growth(*_workforce(spark, data_dir))


def pay_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.pay_inversions(*_workforce(spark, data_dir))


def location_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.location_headcount(*_workforce(spark, data_dir))


def top_paid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.top_paid_employees(read_employees(spark, data_dir))


def high_paying_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.high_paying_departments(*_workforce(spark, data_dir))


def employees_in_department(spark: SparkSession, data_dir: str, dept_name: str | None = "IT") -> DataFrame:
    return workforce.employees_in_department(*_workforce(spark, data_dir), dept_name=dept_name)


def department_employee_count(spark: SparkSession, data_dir: str, dept_name: str | None = "IT") -> DataFrame:
    return workforce.department_employee_count(*_workforce(spark, data_dir), dept_name=dept_name)


def employees_in_location(spark: SparkSession, data_dir: str, location: str | None = "Dhaka") -> DataFrame:
    return workforce.employees_in_location(*_workforce(spark, data_dir), location=location)


def staff_lookup(spark: SparkSession, data_dir: str, terms: str = "it,RESEAU,dhaka") -> DataFrame:
    """Employees found by name, department or location, whatever the case and accents; commas part the terms."""
    return workforce.staff_lookup(*_workforce(spark, data_dir), terms=terms.split(","))


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.salary_ranking(read_employees(spark, data_dir))


def department_salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_salary_ranking(read_employees(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce_load.primary_key_check(*_workforce(spark, data_dir))


def department_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce_load.department_foreign_key_check(*_workforce(spark, data_dir))


def text_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce_load.text_length_check(*_workforce(spark, data_dir))


def load_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both workforce tables; returns the violations (none when the load succeeded).

    When any rule is broken nothing is written and the violation rows are
    returned; :func:`dimwright.plans.workforce_load.load_workforce` raises
    instead, for callers that want the job to fail.
    """
    emp, dept = _workforce(spark, data_dir)
    try:
        workforce_load.load_workforce(emp, dept, workforce_store(spark))
    except workforce_load.WorkforceRejected as rejected:
        return rejected.violations
    return spark.createDataFrame([], workforce_load.VIOLATIONS_SCHEMA)
