"""Workforce reports on a small seed made up for these tests, with answers worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from dimwright.plans import workforce
from dimwright.sources.tables import DEPARTMENTS_SCHEMA, EMPLOYEES_SCHEMA

# Two departments share a name, one has nobody, and one has a mean of exactly 50,000.
DEPARTMENTS = [
    (10, "Research", "Pune"),
    (20, "Support", "Oslo"),
    (30, "Support", "Pune"),
    (40, "Legal", "Oslo"),
    (50, "Archive", None),
]

# Salaries tie, one is missing, one employee has no department and one an unknown one.
EMPLOYEES = [
    (101, "ana", 10, "72000.50"),
    (102, "ben", 10, "48000.00"),
    (103, "cai", 20, "50000.00"),
    (104, "dee", 20, "50000.00"),
    (105, "eli", 30, "51000.00"),
    (106, "fay", 30, None),
    (107, "gus", None, "90000.00"),
    (108, "hal", 77, "12000.00"),
    (109, "ivy", 40, "12000.00"),
]


@pytest.fixture(scope="module")
def emp(spark):
    rows = [(i, n, d, s and Decimal(s), datetime.date(2020, 1, i - 100)) for i, n, d, s in EMPLOYEES]
    return spark.createDataFrame(rows, EMPLOYEES_SCHEMA)


@pytest.fixture(scope="module")
def dept(spark):
    return spark.createDataFrame(DEPARTMENTS, DEPARTMENTS_SCHEMA)


def names(df, col="name"):
    return sorted(r[col] for r in df.collect())


def test_above_average_salary(emp):
    assert names(workforce.above_average_salary(emp)) == ["ana", "cai", "dee", "eli", "gus"]


def test_staffed_departments(emp, dept):
    assert names(workforce.staffed_departments(emp, dept), "department_name") == ["Legal", "Research", "Support"]


def test_employee_directory(emp, dept):
    rows = {r["name"]: r["department_name"] for r in workforce.employee_directory(emp, dept).collect()}
    assert len(rows) == 9
    assert sorted(n for n, d in rows.items() if d == "No Department") == ["gus", "hal"]
    assert rows["fay"] == "Support"


def test_department_headcount(emp, dept):
    got = sorted(tuple(r) for r in workforce.department_headcount(emp, dept).collect())
    assert got == [("Archive", 0), ("Legal", 1), ("Research", 2), ("Support", 2), ("Support", 2)]


def test_top_paid_employees(emp):
    got = [(r["name"], r["salary"]) for r in workforce.top_paid_employees(emp).collect()]
    assert got == [("gus", Decimal("90000.00")), ("ana", Decimal("72000.50")), ("eli", Decimal("51000.00"))]


def test_high_paying_departments(emp, dept):
    got = sorted(tuple(r) for r in workforce.high_paying_departments(emp, dept).collect())
    assert got == [("Research", 60000.25), ("Support", 51000.0)]


def test_employees_in_department(emp, dept):
    assert names(workforce.employees_in_department(emp, dept, "Support")) == ["cai", "dee", "eli", "fay"]
    assert workforce.department_employee_count(emp, dept, "Support").collect()[0][0] == 4


def test_employees_in_location(emp, dept):
    got = sorted((r["name"], r["department"]) for r in workforce.employees_in_location(emp, dept, "Pune").collect())
    assert got == [("ana", "Research"), ("ben", "Research"), ("eli", "Support"), ("fay", "Support")]


def test_salary_ranking(emp):
    got = {r["name"]: r["salary_rank"] for r in workforce.salary_ranking(emp).collect()}
    assert got == {"gus": 1, "ana": 2, "eli": 3, "cai": 4, "dee": 4, "ben": 6, "hal": 7, "ivy": 7, "fay": 9}


def test_unknown_or_null_department_name(emp, dept):
    for name in ("Nowhere", None, "support"):
        assert workforce.employees_in_department(emp, dept, name).count() == 0
        assert workforce.department_employee_count(emp, dept, name).collect()[0][0] == 0


def test_null_salaries_rank_last_and_share_a_rank(spark):
    staff = spark.createDataFrame(
        [(1, "a", None, Decimal("10"), None), (2, "b", None, None, None), (3, "c", None, None, None),
         (4, "d", None, Decimal("10"), None), (5, "e", None, Decimal("20"), None)],
        EMPLOYEES_SCHEMA,
    )
    got = {r["name"]: r["salary_rank"] for r in workforce.salary_ranking(staff).collect()}
    assert got == {"e": 1, "a": 2, "d": 2, "b": 4, "c": 4}
