"""Employees overtaken in pay by colleagues who joined their department later."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimwright.operators.joins import broadcast_if_small
from dimwright.session import materialize

_CELL = ["department_id", "salary", "joining_date"]


def newer_paid_more(days: np.ndarray, pay: np.ndarray, people: np.ndarray) -> np.ndarray:
    """For each row, the ``people`` of all rows with both a later day and higher pay.

    Two different days part at exactly one bit of their rank.  So for each
    bit, rows with the same higher bits are sorted by pay, and a running sum
    over those on the later side counts for those on the earlier one.
    """
    day = np.unique(days, return_inverse=True)[1]
    found = np.zeros(len(day), dtype=np.int64)
    for bit in range(int(day.max(initial=0)).bit_length()):
        order = np.lexsort((-pay, day >> (bit + 1)))
        group, value, later = day[order] >> (bit + 1), pay[order], (day[order] >> bit) & 1 == 1
        counted = np.where(later, people[order], 0)
        before = np.cumsum(counted) - counted
        opens = np.append(True, group[1:] != group[:-1])
        rises = opens | np.append(True, value[1:] != value[:-1])
        place = np.arange(len(order))
        higher = before[np.maximum.accumulate(np.where(rises, place, 0))]
        higher -= before[np.maximum.accumulate(np.where(opens, place, 0))]
        found[order] += np.where(later, 0, higher)
    return found


def _within_block(cells: pd.DataFrame) -> pd.DataFrame:
    # The rank of a salary compares exactly, which its value as a double might not.
    pay = pd.factorize(cells["salary"], sort=True)[0]
    cells["_near"] = newer_paid_more(cells["_day"].to_numpy(), pay, cells["_people"].to_numpy())
    return cells.drop(columns="_day")


def pay_inversions(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """For each employee, how many colleagues joined the department later and are paid more.

    Employees without a known department, a joining date or a salary are left
    out, also as colleagues.  Those equal in department, salary and date are
    counted once for all.  Departments are cut into blocks of neighbouring
    salaries, one per partition, so a large department is spread over many
    tasks: pairs within a block are counted there, and what higher blocks hold
    is summed per joining date.
    """
    known = dept.select(F.col("id").alias("department_id")).where("department_id is not null").distinct()
    staff = emp.join(broadcast_if_small(known), "department_id", "left_semi").where("joining_date is not null and salary is not null")
    cells = staff.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("_people")).repartitionByRange("department_id", "salary")
    cells = materialize(cells.withColumn("_block", F.spark_partition_id()), "pay-cells")

    block = ["department_id", "_block"]
    near = cells.withColumn("_day", F.unix_date("joining_date")).groupBy(*block)
    near = near.applyInPandas(_within_block, cells.withColumn("_near", F.lit(0).cast("long")).schema)

    joined = cells.groupBy(*block, "joining_date").agg(F.sum("_people").alias("_people"))
    blocks = joined.groupBy(*block).agg(F.sum("_people").alias("_size"))
    split = blocks.groupBy("department_id").agg(F.count(F.lit(1)).alias("_blocks"), F.sum("_size").alias("_staff"))
    # One row for each block and joining date of a department that has several blocks.
    wide = joined.join(split.where("_blocks > 1"), "department_id", "left_semi")
    grid = wide.select("department_id", "joining_date").distinct().join(blocks.select(*block), "department_id")
    grid = grid.join(joined, [*block, "joining_date"], "left")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    higher = F.sum("_people").over(before.partitionBy("department_id", "joining_date").orderBy(F.desc("_block")))
    later = F.sum("_higher").over(before.partitionBy(*block).orderBy(F.desc("joining_date")))
    far = grid.withColumn("_higher", higher).select(*block, "joining_date", F.coalesce(later, F.lit(0)).alias("_far"))

    counts = near.join(far, [*block, "joining_date"], "left")
    counts = counts.select(*_CELL, (F.col("_near") + F.coalesce("_far", F.lit(0))).alias("newer_paid_more"))
    found = staff.select("id", "name", *_CELL).join(counts, _CELL).join(split, "department_id")
    return found.select("id", "name", "department_id", (F.col("_staff") - 1).alias("colleagues"), "newer_paid_more")


PAY_INVERSIONS_SQL = """WITH staff AS (
  SELECT * FROM employees
  WHERE department_id IN (SELECT id FROM departments) AND joining_date IS NOT NULL AND salary IS NOT NULL)
SELECT e.id, e.name, e.department_id, COUNT(*) - 1 AS colleagues,
  COUNT(*) FILTER (WHERE c.joining_date > e.joining_date AND c.salary > e.salary) AS newer_paid_more
FROM staff e JOIN staff c ON c.department_id = e.department_id
GROUP BY e.id, e.name, e.department_id"""
