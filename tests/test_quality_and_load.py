"""Constraint checks with injected violations, and the all-or-nothing workforce load."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dimwright.plans import workforce_load
from dimwright.plans.staging import staging_check
from dimwright.sources.store import TableStore
from dimwright.sources.tables import DEPARTMENTS_SCHEMA, EMPLOYEES_SCHEMA
from tests.phones import feed, phone

LONG = "n" * 51


@pytest.fixture()
def dept(spark):
    return spark.createDataFrame(
        [(1, "HR", "Dhaka"), (2, "IT", "  Dhaka"), (3, None, None), (4, "x" * 50, "y" * 51)], DEPARTMENTS_SCHEMA
    )


@pytest.fixture()
def emp(spark):
    return spark.createDataFrame(
        [
            (1, "a", 1, Decimal("1"), None),
            (2, "b", None, None, None),
            (3, "c", 99, None, None),
            (3, LONG, 2, None, None),
            (None, "d", 1, None, None),
        ],
        EMPLOYEES_SCHEMA,
    )


def test_primary_key_check(emp, dept):
    got = {(r[0], r[1]): r[2] for r in workforce_load.primary_key_check(emp, dept).collect()}
    assert got == {("employees", 3): 2, ("employees", None): 1}


def test_foreign_key_check_ignores_null(emp, dept):
    got = [(r[0], r[1]) for r in workforce_load.department_foreign_key_check(emp, dept).collect()]
    assert got == [(3, 99)]


def test_text_length_check(emp, dept):
    got = sorted(tuple(r) for r in workforce_load.text_length_check(emp, dept).collect())
    assert got == [("departments", 4, "location", 51), ("employees", 3, "name", 51)]


def test_load_fails_and_writes_nothing(spark, scratch, emp, dept):
    store = TableStore(spark, f"{scratch}/wf")
    with pytest.raises(workforce_load.WorkforceRejected) as caught:
        workforce_load.load_workforce(emp, dept, store)
    rules = sorted((tuple(r) for r in caught.value.violations.collect()), key=repr)
    assert rules == sorted(
        [
            ("departments", 4, "location_length"),
            ("employees", 3, "foreign_key"),
            ("employees", 3, "name_length"),
            ("employees", 3, "primary_key"),
            ("employees", 3, "primary_key"),
            ("employees", None, "primary_key"),
        ],
        key=repr,
    )
    with pytest.raises(LookupError):
        store.read("employees")


def test_clean_load_writes_both_tables_and_reruns_replace(spark, scratch, dept):
    store = TableStore(spark, f"{scratch}/wf")
    clean = spark.createDataFrame([(1, "a", 1, Decimal("5"), None), (2, "b", None, None, None)], EMPLOYEES_SCHEMA)
    ok_dept = dept.where("id < 4")
    assert workforce_load.load_workforce(clean, ok_dept, store) == {"departments": 3, "employees": 2}
    workforce_load.load_workforce(clean.where("id = 1"), ok_dept, store)
    tables = store.read_set(["departments", "employees"])
    assert tables["employees"].count() == 1
    assert tables["employees"].schema == EMPLOYEES_SCHEMA


def test_staging_check_counts_repeats(spark):
    rows = [phone(brand_name=None), phone(brand_name=None), phone(os=None, model="m" * 101), phone()]
    got = {r[0]: r[1] for r in staging_check(feed(spark, rows)).collect()}
    assert got == {"null_brand_name": 2, "null_os": 1, "long_model": 1}


def test_text_values_that_do_not_convert_are_reported(spark):
    from dimwright.operators.quality import check_convertible, conform_types
    from dimwright.sources.tables import EMPLOYEES_SCHEMA

    # Made-up export rows with text columns, one salary and one date not convertible.
    raw = spark.createDataFrame(
        [("1", "a", "1", "45000.50", "2020-01-15"), ("2", "b", None, "lots", "2020-13-40"), ("3", "c", "2", None, None)],
        "id string, name string, department_id string, salary string, joining_date string",
    )
    got = sorted(tuple(r) for r in check_convertible(raw, "id", EMPLOYEES_SCHEMA).collect())
    assert got == [("2", "joining_date", "2020-13-40"), ("2", "salary", "lots")]
    typed = conform_types(raw.where("id != '2'"), EMPLOYEES_SCHEMA)
    assert typed.schema == EMPLOYEES_SCHEMA
    assert typed.where("id = 1").first()["salary"] == Decimal("45000.50")


def test_command_line_lists_every_job():
    from dimwright.__main__ import available_jobs

    names = available_jobs()
    assert {"build_warehouse", "brand_summary", "salary_ranking", "fact_stream_ingest"} <= set(names)
    assert "phone_store" not in names
