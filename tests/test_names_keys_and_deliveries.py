"""Matching by collation, one row per key, tables named in a database, and deliveries of employees."""

from __future__ import annotations

import datetime
import random
import unicodedata

import pytest

from dimwright import jobs
from dimwright.operators.aggregates import first_per_key
from dimwright.plans import warehouse, workforce, workforce_load
from dimwright.plans.star import WAREHOUSE_TABLES
from dimwright.sources.names import name_tables
from dimwright.sources.store import TableStore
from dimwright.sources.tables import DEPARTMENTS_SCHEMA, EMPLOYEES_SCHEMA, read_staging

DEPARTMENTS = [(1, "IT", "Dhaka"), (2, "it", "dhaka"), (3, "Réseau", None), (4, "IT ", "DHAKA"), (5, None, "Paris")]


def employee(number, name, department, joined=datetime.date(2020, 1, 1)):
    return (number, name, department, None, joined)


@pytest.fixture(scope="module")
def dept(spark):
    return spark.createDataFrame(DEPARTMENTS, DEPARTMENTS_SCHEMA)


@pytest.fixture(scope="module")
def emp(spark):
    names = ["It", "ÍT", None, "Ana", "réseau", "Réseau", "Dhaka"]
    rows = [employee(i, names[i % 7], [1, 2, 3, 4, 5, None, 99][i // 7]) for i in range(49)]
    return spark.createDataFrame(rows, EMPLOYEES_SCHEMA)


def folded(text):
    return None if text is None else "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower()


def test_staff_lookup_ignores_case_and_accents_but_not_white_space(emp, dept):
    terms = ["it", "RESEAU", "dhaka", "IT "]
    by_id = {d[0]: d for d in DEPARTMENTS}
    want = set()
    for row in emp.collect():
        _, department, location = by_id.get(row.department_id, (None, None, None))
        held = {folded(v) for v in (row.name, department, location) if v is not None}
        want |= {(t, row.id, row.name, department, location) for t in terms if folded(t) in held}
    got = workforce.staff_lookup(emp, dept, [*terms, "it"]).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert workforce.staff_lookup(emp, dept, []).count() == 0


def test_departments_are_found_exactly_unless_a_collation_is_given(emp, dept, scratch):
    count = lambda **more: workforce.department_employee_count(emp, dept, "it", **more).first().employee_count
    assert (count(), count(collation="UNICODE_CI_AI"), count(collation="UTF8_LCASE")) == (7, 14, 14)
    assert workforce.employees_in_location(emp, dept, None, collation="UNICODE_CI_AI").count() == 0
    dept.write.parquet(f"{scratch}/departments")
    stored = emp.sparkSession.read.parquet(f"{scratch}/departments")
    plan = workforce.employees_in_department(emp, stored, "IT")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(name,IT)" in plan


def test_first_row_per_key_equals_a_sort(spark):
    draw = random.Random(2)
    value = lambda *choices: draw.choice([None, *choices])
    rows = [("hot" if i % 3 == 0 else value("a", "é", "A"), value(0, 5, -1), value(1.5, 0.0), value("x", "Z", "ö")) for i in range(900)]
    first = {}
    order = lambda r: [(v is None, v.encode() if isinstance(v, str) else v or 0) for v in (r[2], r[1], r[3])]
    for row in rows:
        first[row[0]] = min(first.get(row[0], row), row, key=order)
    df = spark.createDataFrame(rows, "k string, b int, c double, d string").repartition(7)
    once = first_per_key(df, ["k"], ["c"])
    assert once.columns == df.columns and sorted(map(str, once.collect())) == sorted(str(r) for r in map(tuple_row(df), first.values()))
    assert sorted(map(str, first_per_key(once, ["k"], ["c"]).collect())) == sorted(map(str, once.collect()))
    assert first_per_key(df.limit(0), ["k"], ["c"]).count() == 0


def tuple_row(df):
    from pyspark.sql import Row

    return lambda values: Row(*df.columns)(*values)


def test_names_follow_the_newest_build_together(spark, data_root, scratch):
    staging = read_staging(spark, f"{data_root}/sf0.001")
    store, database = TableStore(spark, f"{scratch}/store"), "named_phones"
    counts = lambda: {t: spark.table(f"{database}.{t}").count() for t in WAREHOUSE_TABLES}
    with pytest.raises(LookupError):
        name_tables(store, WAREHOUSE_TABLES, database)
    first = warehouse.build_warehouse(staging.where("price < 20000"), store)
    name_tables(store, WAREHOUSE_TABLES, database)
    assert counts() == first.counts
    second = warehouse.refresh_warehouse(staging.where("price >= 20000"), store)
    assert counts() == first.counts  # not published yet
    for _ in range(2):
        named = name_tables(store, WAREHOUSE_TABLES, database)
        assert counts() == {r.table_name: r.kept + r.added for r in second.collect()}
    for name, df in store.read_set(WAREHOUSE_TABLES).items():
        assert named[name].columns == df.columns and named[name].exceptAll(df).count() == 0
    third = warehouse.build_warehouse(staging.where("price < 9000"), store)
    name_tables(store, WAREHOUSE_TABLES, database)
    assert counts() == third.counts
    fact = spark.table(f"{database}.{WAREHOUSE_TABLES[-1]}")
    assert all(third.build_id in file for file in fact.inputFiles())  # files of other builds are not read


def test_publishing_job_builds_once(spark, data_root):
    rows = {r.table_name: r for r in jobs.publish_warehouse(spark, f"{data_root}/sf0.001", "job_phones").collect()}
    assert set(rows) == set(WAREHOUSE_TABLES)
    assert all(spark.table(f"job_phones.{t}").columns == r.column_names and r.row_count > 0 for t, r in rows.items())


def test_deliveries_are_added_whole_or_not_at_all(spark, emp, dept, scratch):
    store = TableStore(spark, f"{scratch}/workforce")
    workforce_load.load_workforce(emp.where("department_id is null or department_id < 9"), dept, store)
    stored = lambda: {r.id for r in store.read("employees").collect()}
    before = stored()
    files = set(store.read("employees").inputFiles())
    good = [employee(100, "n" * 50, 1), employee(101, None, None)]
    bad = [employee(3, "stored", 1), employee(102, "twice", 1), employee(102, "twice", 2), employee(103, "n" * 51, 98), employee(104, "x", 98)]
    make = lambda rows: spark.createDataFrame(rows, EMPLOYEES_SCHEMA)
    with pytest.raises(workforce_load.WorkforceRejected) as refused:
        workforce_load.add_employees(make(good + bad), store)
    assert refused.value.total == 5 and {r.id for r in refused.value.violations.collect()} == {3, 102, 103, 104}
    assert stored() == before
    assert workforce_load.add_employees(make(good), store) == 2
    assert stored() == before | {100, 101} and store.read("departments").count() == len(DEPARTMENTS)
    assert files < set(store.read("employees").inputFiles())  # stored files stay as they are
    assert workforce_load.add_employees(make([]), store) == 0
    with pytest.raises(workforce_load.WorkforceRejected):
        workforce_load.add_employees(make(good[:1]), store)
    missing = workforce_load.delivery_violations(make(good).selectExpr("cast(null as long) id", "name", "department_id", "salary", "joining_date"), emp, dept)
    assert missing.count() == 2
