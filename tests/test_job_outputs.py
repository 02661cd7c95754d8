"""Build jobs return their declared columns, with dense ids, at the smallest scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimwright import jobs
from dimwright.__main__ import main
from dimwright.plans.star import DIMENSION_BY_TABLE
from dimwright.sources.tables import read_departments, read_employees, read_staging

DIMENSION_JOBS = {
    jobs.dim_brand: ["brand_id", "brand_name"],
    jobs.dim_model: ["model_id", "model_name", "brand_id"],
    jobs.dim_processor: ["processor_id", "processor_brand", "num_cores", "processor_speed"],
    jobs.dim_battery: ["battery_id", "battery_capacity", "fast_charging_available", "fast_charging"],
    jobs.dim_memory: ["memory_id", "ram_capacity", "extended_memory_available", "internal_memory"],
    jobs.dim_display: ["display_id", "screen_size", "refresh_rate", "resolution_height", "resolution_width"],
    jobs.dim_camera: ["camera_id", "num_rear_cameras", "primary_camera_rear", "primary_camera_front"],
    jobs.dim_os: ["os_id", "os"],
}

FACT_COLUMNS = [
    "smartphone_id", "brand_id", "model_id", "processor_id", "battery_id", "memory_id",
    "display_id", "camera_id", "os_id", "price", "avg_rating", "is_5G",
]


def assert_dense(df, key):
    lo, hi, d, n = df.agg(F.min(key), F.max(key), F.countDistinct(key), F.count("*")).first()
    assert (lo, hi, d) == (1, n, n)


@pytest.mark.parametrize("job", list(DIMENSION_JOBS), ids=[j.__name__ for j in DIMENSION_JOBS])
def test_dimension_job(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.001")
    cols = DIMENSION_JOBS[job]
    assert df.columns == cols
    assert_dense(df, cols[0])
    if job is jobs.dim_model:
        return  # holds the brand's key in place of its name
    dim = DIMENSION_BY_TABLE[job.__name__]
    feed = read_staging(spark, f"{data_root}/sf0.001").select(*dim.staging_columns).distinct()
    members = df.select(*[F.col(name).alias(source) for source, name in dim.columns])
    assert members.exceptAll(feed).count() == feed.exceptAll(members).count() == 0


@pytest.mark.parametrize("job", [jobs.dim_processor, jobs.dim_battery, jobs.dim_memory, jobs.dim_display, jobs.dim_camera])
def test_dimension_without_rules_ignores_other_columns(spark, data_root, job):
    feed = read_staging(spark, f"{data_root}/odd")
    assert feed.where("brand_name is null or os is null").count() > 0
    assert job(spark, f"{data_root}/odd").count() == feed.select(*DIMENSION_BY_TABLE[job.__name__].staging_columns).distinct().count()


@pytest.mark.parametrize("job", [jobs.fact_smartphones, jobs.fact_smartphones_null_safe])
def test_fact_jobs(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.001")
    assert df.columns == FACT_COLUMNS
    assert_dense(df, "smartphone_id")
    for key in FACT_COLUMNS[1:9]:
        assert df.where(F.col(key).isNull()).count() == 0


def test_integrity_and_spelling_jobs(spark, data_root):
    assert jobs.star_integrity_check(spark, f"{data_root}/sf0.001").count() == 0
    variants = jobs.brand_spelling_variants(spark, f"{data_root}/sf0.001")
    assert variants.columns == ["folded_name", "spellings", "staging_rows"]
    assert variants.where(F.col("spellings") < 2).count() == 0


def test_rejected_workforce_load_fails_on_the_command_line(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    data = f"{data_root}/sf0.001"
    assert main(["load_workforce", data, "--output", f"{scratch}/violations"]) == 2
    written = {tuple(r) for r in spark.read.parquet(f"{scratch}/violations").collect()}
    staff, departments = read_employees(spark, data).toPandas(), read_departments(spark, data).toPandas()
    unknown = staff.department_id.notna() & ~staff.department_id.isin(departments.id)
    assert {i for _, i, rule in written if rule == "foreign_key"} == set(staff.id[unknown]) != set()
    assert {i for t, i, r in written if (t, r) == ("employees", "name_length")} == set(staff.id[staff.name.str.len() > 50])


def test_command_line_passes_parameters(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    staffed = jobs.staffed_departments(spark, data).where("department_name != 'IT'")
    name = staffed.orderBy("department_name").first()[0]
    assert main(["employees_in_department", data, "--set", f"dept_name={name}", "--output", f"{scratch}/staff"]) == 0
    assert spark.read.parquet(f"{scratch}/staff").count() == jobs.employees_in_department(spark, data, name).count()
