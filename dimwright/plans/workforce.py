"""Workforce reports over ``employees`` and ``departments``.

An employee's department is the departments row whose id equals its
department_id; a null or unknown department_id has none.  Per-department
work starts by aggregating employees on department_id (partial aggregation
absorbs a department holding a large share of all staff) and only then
meets the departments table, which is broadcast after a row-count check.
Row order is unspecified unless a report says otherwise.  Each report has a
DuckDB reference query beside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimwright.functions.columns import exact_mean, text_equals
from dimwright.operators.joins import broadcast_if_small
from dimwright.operators.keys import rank_by

NO_DEPARTMENT = "No Department"


def _staff_counts(emp: DataFrame) -> DataFrame:
    """Per department id: employees rows, salary sum and non-null salary count."""
    return (
        emp.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("_staff"),
            F.sum("salary").alias("_salary_sum"),
            F.count("salary").alias("_salaries"),
        )
    )


def _departments(dept: DataFrame, limit: int) -> DataFrame:
    return broadcast_if_small(dept, limit)


def above_average_salary(emp: DataFrame) -> DataFrame:
    """Employees paid strictly more than the mean salary of all employees.

    Compared exactly: salary x count > sum of salaries, both decimal.
    """
    stats = emp.agg(F.sum("salary").alias("s"), F.count("salary").alias("n"))
    return emp.where(F.col("salary") * stats.select("n").scalar() > stats.select("s").scalar()).select(
        "name", "salary"
    )


ABOVE_AVERAGE_SALARY_SQL = """SELECT name, salary FROM employees
WHERE salary * (SELECT COUNT(salary) FROM employees) > (SELECT SUM(salary) FROM employees)"""


def staffed_departments(emp: DataFrame, dept: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct names of departments with at least one employee."""
    staffed_ids = emp.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    d = _departments(dept, limit)
    return (
        staffed_ids.join(d, staffed_ids["department_id"] == d["id"])
        .select(d["name"].alias("department_name"))
        .distinct()
    )


def employee_directory(emp: DataFrame, dept: DataFrame, limit: int | None = None) -> DataFrame:
    """Every employee with their department's name, or 'No Department'."""
    d = _departments(dept.select(F.col("id").alias("_dept_id"), F.col("name").alias("_dept_name")), limit)
    assigned = emp.where(F.col("department_id").isNotNull())
    # Employees without a department need no lookup; keeping them out of the
    # join stops a large null group from landing in one shuffle partition.
    joined = assigned.join(d, assigned["department_id"] == F.col("_dept_id"), "left").select(
        assigned["name"], F.coalesce(F.col("_dept_name"), F.lit(NO_DEPARTMENT)).alias("department_name")
    )
    unassigned = emp.where(F.col("department_id").isNull()).select("name", F.lit(NO_DEPARTMENT).alias("department_name"))
    return joined.unionByName(unassigned)


def department_headcount(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Headcount of every departments row, 0 when it has no employees."""
    staff = _staff_counts(emp)
    return dept.join(staff, dept["id"] == staff["department_id"], "left").select(
        dept["name"].alias("department_name"), F.coalesce(F.col("_staff"), F.lit(0)).cast("long").alias("total_employees")
    )


def department_salary_summary(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Per departments row: name, location, headcount and mean salary."""
    staff = _staff_counts(emp)
    return dept.join(staff, dept["id"] == staff["department_id"], "left").select(
        dept["id"].alias("department_id"),
        dept["name"].alias("department_name"),
        dept["location"],
        F.coalesce(F.col("_staff"), F.lit(0)).cast("long").alias("total_employees"),
        F.try_divide(F.col("_salary_sum").cast("double"), F.col("_salaries")).alias("avg_salary"),
    )


DEPARTMENT_SALARY_SUMMARY_SQL = """SELECT d.id AS department_id, d.name AS department_name, d.location,
  COUNT(e.id) AS total_employees, CAST(SUM(e.salary) AS DOUBLE) / COUNT(e.salary) AS avg_salary
FROM departments d LEFT JOIN employees e ON d.id = e.department_id GROUP BY d.id, d.name, d.location"""


def department_growth(emp: DataFrame, dept: DataFrame, limit: int | None = None) -> DataFrame:
    """Per department and year with joiners: their number, their mean salary and the headcount reached.

    Employees without a known department or a joining date are left out.
    """
    joined = emp.where("department_id is not null and joining_date is not null")
    years = joined.groupBy("department_id", F.year("joining_date").alias("year")).agg(
        F.count(F.lit(1)).alias("joiners"), exact_mean("salary").alias("average_salary")
    )
    names = _departments(dept.select(F.col("id").alias("department_id"), F.col("name").alias("department_name")), limit)
    so_far = Window.partitionBy("department_id").orderBy("year")
    return years.join(names, "department_id").select(
        "department_id", "department_name", "year", "joiners", "average_salary",
        F.sum("joiners").over(so_far).alias("headcount"),
    )


DEPARTMENT_GROWTH_SQL = """SELECT d.id AS department_id, d.name AS department_name,
  CAST(year(e.joining_date) AS INTEGER) AS year, COUNT(*) AS joiners,
  CAST(SUM(e.salary) AS DOUBLE) / COUNT(e.salary) AS average_salary,
  CAST(SUM(COUNT(*)) OVER (PARTITION BY d.id ORDER BY year(e.joining_date)) AS BIGINT) AS headcount
FROM employees e JOIN departments d ON e.department_id = d.id
WHERE e.joining_date IS NOT NULL GROUP BY d.id, d.name, year(e.joining_date)"""


def location_headcount(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Per location (null is one group): departments there and their employees."""
    staff = _staff_counts(emp)
    return (
        dept.join(staff, dept["id"] == staff["department_id"], "left")
        .groupBy(dept["location"])
        .agg(
            F.count(F.lit(1)).alias("departments"),
            F.coalesce(F.sum("_staff"), F.lit(0)).cast("long").alias("employees"),
        )
    )


LOCATION_HEADCOUNT_SQL = """SELECT d.location, COUNT(DISTINCT d.id) AS departments, COUNT(e.id) AS employees
FROM departments d LEFT JOIN employees e ON d.id = e.department_id GROUP BY d.location"""


def top_paid_employees(emp: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-paid employees; null salaries last."""
    return (
        emp.orderBy(F.col("salary").desc_nulls_last(), F.col("name").asc_nulls_first(), F.col("id").asc_nulls_first())
        .limit(k)
        .select("name", "salary")
    )


TOP_PAID_EMPLOYEES_SQL = """SELECT name, salary FROM employees
ORDER BY salary DESC NULLS LAST, name NULLS FIRST, id NULLS FIRST LIMIT 3"""


def high_paying_departments(
    emp: DataFrame, dept: DataFrame, above: int | str | Decimal = 50000, limit: int | None = None
) -> DataFrame:
    """Departments whose mean salary is strictly above ``above`` (compared exactly)."""
    threshold = F.lit(Decimal(str(above)))
    staff = _staff_counts(emp).where(F.col("_salary_sum") > F.col("_salaries") * threshold)
    d = _departments(dept, limit)
    return staff.join(d, staff["department_id"] == d["id"]).select(
        d["name"].alias("department_name"),
        F.try_divide(F.col("_salary_sum").cast("double"), F.col("_salaries")).alias("avg_salary"),
    )


HIGH_PAYING_DEPARTMENTS_SQL = """SELECT d.name AS department_name, CAST(SUM(e.salary) AS DOUBLE) / COUNT(e.salary) AS avg_salary
FROM departments d JOIN employees e ON d.id = e.department_id
GROUP BY d.id, d.name HAVING SUM(e.salary) > COUNT(e.salary) * 50000"""


def _members_of(
    emp: DataFrame, dept: DataFrame, column: str, value: str | None, limit: int | None, collation: str | None
) -> DataFrame:
    """Employees joined to departments whose ``column`` equals ``value`` (null matches nothing)."""
    chosen = dept.where(text_equals(column, value, collation)).select(
        F.col("id").alias("_dept_id"), F.col("name").alias("_dept_name"), F.col("location").alias("_dept_location")
    )
    return emp.join(broadcast_if_small(chosen, limit), emp["department_id"] == F.col("_dept_id"))


def employees_in_department(
    emp: DataFrame, dept: DataFrame, dept_name: str | None = "IT", limit: int | None = None, collation: str | None = None
) -> DataFrame:
    """Employees of every department with this name, compared exactly unless a ``collation`` is given."""
    return _members_of(emp, dept, "name", dept_name, limit, collation).select("name", "salary", "joining_date")


def department_employee_count(
    emp: DataFrame, dept: DataFrame, dept_name: str | None = "IT", limit: int | None = None, collation: str | None = None
) -> DataFrame:
    """One row: how many employees the departments with this name have (0 if none)."""
    return _members_of(emp, dept, "name", dept_name, limit, collation).agg(F.count(F.lit(1)).alias("employee_count"))


def employees_in_location(
    emp: DataFrame, dept: DataFrame, location: str | None = "Dhaka", limit: int | None = None, collation: str | None = None
) -> DataFrame:
    """Employees whose department is at this location, compared exactly unless a ``collation`` is given."""
    return _members_of(emp, dept, "location", location, limit, collation).select(
        "name", F.col("_dept_name").alias("department"), F.col("_dept_location").alias("location")
    )


def salary_ranking(emp: DataFrame) -> DataFrame:
    """Every employee ranked by salary, highest first; ties share a rank, nulls rank last."""
    return rank_by(emp.select("name", "salary"), "salary", "salary_rank", descending=True)


SALARY_RANKING_SQL = """SELECT name, salary,
  CAST(RANK() OVER (ORDER BY salary DESC NULLS LAST) AS BIGINT) AS salary_rank FROM employees"""


def department_salary_ranking(emp: DataFrame) -> DataFrame:
    """Rank employees by salary within their department, highest first; ties share a rank.

    Employees without a department form one group; null salaries rank last
    in their group.
    """
    return rank_by(
        emp.select("department_id", "name", "salary"), "salary", "salary_rank", descending=True, by=["department_id"]
    )


DEPARTMENT_SALARY_RANKING_SQL = """SELECT department_id, name, salary,
  CAST(RANK() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS BIGINT) AS salary_rank
FROM employees"""


def staff_lookup(
    emp: DataFrame, dept: DataFrame, terms: Sequence[str], collation: str | None = "UNICODE_CI_AI", limit: int | None = None
) -> DataFrame:
    """Employees whose own name, department or location equals a search term, by default whatever its case and accents.

    One row for each term and employee; white space counts, and nulls match nothing.
    """
    d = dept.select(F.col("id").alias("_dept_id"), F.col("name").alias("department"), "location")
    staff = emp.join(broadcast_if_small(d, limit), F.col("department_id") == F.col("_dept_id"), "left")

    def meets(term: str) -> Column:
        same = [F.coalesce(text_equals(c, term, collation), F.lit(False)) for c in (emp["name"], "department", "location")]
        return F.when(reduce(Column.__or__, same), F.lit(term))

    found = F.array_compact(F.array(F.lit(None).cast("string"), *[meets(term) for term in dict.fromkeys(terms)]))
    return staff.select(F.explode(found).alias("term"), emp["id"], emp["name"], "department", "location")
