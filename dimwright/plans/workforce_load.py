"""Validate and load the workforce tables.

Checks run as distributed jobs and return offending rows.  The load writes
both tables only when no rule is broken, into a new build of a
:class:`~dimwright.sources.store.TableStore`, so a rerun replaces both at
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.operators.quality import (
    check_foreign_key,
    check_primary_key,
    check_text_length,
    conform_types,
    rows_with_bad_key,
)
from dimwright.session import materialize
from dimwright.sources.store import TableStore, new_build_id
from dimwright.sources.tables import DEPARTMENTS_SCHEMA, EMPLOYEES_SCHEMA

# Declared maximum length, in characters, of the workforce text columns.
TEXT_LIMIT = 50
TEXT_COLUMNS = {"departments": ["name", "location"], "employees": ["name"]}


def primary_key_check(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Id values that are null or repeated, per table, with the rows holding them."""
    parts = [
        check_primary_key(df, ["id"], "rows").select(F.lit(name).alias("table_name"), "id", "rows")
        for name, df in (("departments", dept), ("employees", emp))
    ]
    return parts[0].unionByName(parts[1])


PRIMARY_KEY_CHECK_SQL = """SELECT 'departments' AS table_name, id, COUNT(*) AS "rows" FROM departments
GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'employees', id, COUNT(*) FROM employees GROUP BY id HAVING id IS NULL OR COUNT(*) > 1"""


def department_foreign_key_check(emp: DataFrame, dept: DataFrame, limit: int | None = None) -> DataFrame:
    """Employees whose non-null department_id matches no department."""
    return check_foreign_key(emp, dept, ["department_id"], ["id"], limit).select("id", "department_id")


DEPARTMENT_FOREIGN_KEY_CHECK_SQL = """SELECT id, department_id FROM employees e
WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id)"""


def text_length_check(emp: DataFrame, dept: DataFrame, max_chars: int = TEXT_LIMIT) -> DataFrame:
    """Names and locations longer than their columns allow, one row per value."""
    parts = [
        check_text_length(df, "id", TEXT_COLUMNS[name], max_chars).select(
            F.lit(name).alias("table_name"), "id", "column_name", "length"
        )
        for name, df in (("departments", dept), ("employees", emp))
    ]
    return parts[0].unionByName(parts[1])


TEXT_LENGTH_CHECK_SQL = """SELECT 'departments' AS table_name, id, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length
FROM departments WHERE length(name) > 50
UNION ALL SELECT 'departments', id, 'location', CAST(length(location) AS INTEGER) FROM departments WHERE length(location) > 50
UNION ALL SELECT 'employees', id, 'name', CAST(length(name) AS INTEGER) FROM employees WHERE length(name) > 50"""


def workforce_violations(emp: DataFrame, dept: DataFrame, limit: int | None = None) -> DataFrame:
    """Every broken load rule, one row per offending row: table_name, id, rule."""

    def tag(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), F.lit(rule).alias("rule"))

    parts = [
        tag(rows_with_bad_key(dept, ["id"]), "departments", "primary_key"),
        tag(rows_with_bad_key(emp, ["id"]), "employees", "primary_key"),
        tag(check_foreign_key(emp, dept, ["department_id"], ["id"], limit), "employees", "foreign_key"),
    ]
    for table, df in (("departments", dept), ("employees", emp)):
        for col in TEXT_COLUMNS[table]:
            parts.append(tag(df.where(F.char_length(col) > TEXT_LIMIT), table, f"{col}_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class WorkforceRejected(ValueError):
    """The workforce tables break a load rule; nothing was written."""

    def __init__(self, violations: DataFrame, total: int):
        self.violations = violations
        self.total = total
        super().__init__(f"workforce load rejected: {total} violations")


def load_workforce(emp: DataFrame, dept: DataFrame, store: TableStore, limit: int | None = None) -> dict[str, int]:
    """Write departments and employees with their declared types, or fail.

    The violations are written once under the checkpoint directory and
    counted; if there are any, :class:`WorkforceRejected` carries them and
    nothing is written.  Otherwise both tables are committed together and
    their row counts returned.
    """
    violations = materialize(workforce_violations(emp, dept, limit), "workforce-violations")
    total = violations.count()
    if total:
        raise WorkforceRejected(violations, total)
    typed = {"departments": conform_types(dept, DEPARTMENTS_SCHEMA), "employees": conform_types(emp, EMPLOYEES_SCHEMA)}
    return store.publish(typed)


VIOLATIONS_SCHEMA = "table_name string, id bigint, rule string"


def delivery_violations(delivery: DataFrame, emp: DataFrame, dept: DataFrame) -> DataFrame:
    """The rows of a delivery that break a rule beside the stored workforce, each once.

    An id has to be there, once, and not stored yet; a department_id is null
    or stored; a name has at most 50 characters.
    """
    taken = emp.select(F.col("id").alias("_id"))
    repeated = delivery.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 and id is not null").select(F.col("id").alias("_id"))
    clashing = taken.union(repeated).distinct()
    known = dept.select(F.col("id").alias("_dept")).where("_dept is not null").distinct()
    checked = delivery.join(clashing, F.col("id") == F.col("_id"), "left").join(known, F.col("department_id") == F.col("_dept"), "left")
    bad_department = F.col("department_id").isNotNull() & F.col("_dept").isNull()
    too_long = F.coalesce(F.char_length("name") > TEXT_LIMIT, F.lit(False))
    return checked.where(F.col("id").isNull() | F.col("_id").isNotNull() | bad_department | too_long).select(*delivery.columns)


def add_employees(delivery: DataFrame, store: TableStore) -> int:
    """Add new employees to the stored workforce and return how many, or add none of them.

    Only the delivery is written, as a part of a new build that extends the
    stored one.  If any of its rows breaks a rule, :class:`WorkforceRejected`
    carries those rows.  Run one delivery at a time: of two that start from
    the same build, readers see the one committed last.
    """
    tables = ["departments", "employees"]
    base = store.latest_build(tables)
    stored = store.read_set(tables, base)
    rows = materialize(conform_types(delivery, EMPLOYEES_SCHEMA), "delivery")
    violations = materialize(delivery_violations(rows, stored["employees"], stored["departments"]), "delivery-violations")
    total, added = violations.count(), rows.count()
    if total:
        raise WorkforceRejected(violations, total)
    if added:
        build_id = new_build_id()
        store.stage(build_id, "departments", stored["departments"].limit(0))
        store.stage(build_id, "employees", rows)
        store.commit(build_id, {t: stored[t].count() + (added if t == "employees" else 0) for t in tables}, extends=base)
    return added
