"""Aggregates that need more than a single built-in function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both values are present.

    Built from the co-moment aggregates, with the divisor guarded: null for
    fewer than two pairs or a zero variance on either side, never an error.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.try_divide(
        F.regr_sxy(yc, xc),
        F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)),
    )


def leading_rows(df: DataFrame, key: Column, k: int) -> DataFrame:
    """The distinct rows among which are the ``k`` with the greatest ``key``, repeats in ``df`` not counted.

    The k greatest distinct keys belong to at least k distinct rows, so rows
    below the last of them can go before anything is de-duplicated: only the
    keys and the few leading rows are shuffled, not the table.  ``key`` is a
    struct, in which nulls come last.  All rows stay if there are fewer keys.
    """
    keyed = df.withColumn("_key", key)
    keys = keyed.select("_key").distinct().orderBy(F.col("_key").desc()).limit(k)
    return keyed.where(F.col("_key") >= keys.agg(F.min("_key")).scalar()).drop("_key").dropDuplicates()


#: A group with more than one row in so many is grouped before the shuffle too.
LARGE_SHARE = 1000
#: Rows are counted in so many parts, by the hash of their keys, to find such groups.
HASH_PARTS = 1 << 16
#: A task groups about so many rows, unless the feed is very large or too small to keep all cores busy.
PARTITION_ROWS = 200_000
#: Up to so many partitions, a task writes the rows it deals out at once; for more it first holds and sorts all it has read.
DIRECT_PARTITIONS = 200


def partitions_for(rows: int) -> int:
    """How many partitions to deal ``rows`` into, so that neither those who deal nor those who get them hold many.

    One for :data:`PARTITION_ROWS` rows, but no more than :data:`DIRECT_PARTITIONS`
    until each has ten times as many.
    """
    return max(min(-(-rows // PARTITION_ROWS), DIRECT_PARTITIONS), -(-rows // (10 * PARTITION_ROWS)))


def group_rows(df: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """``df.groupBy(*keys).agg(*values)`` for keys that few rows share, or their distinct values alone.

    Grouping before the shuffle would keep nearly every row of a task in its
    memory, so rows are shuffled first and each task groups its part.  Only
    very large groups are grouped before the shuffle as well, with what shares
    their part of the hash values: a row delivered millions of times moves once
    per task.  The counts of the parts decide the way of a group, never its
    result.  More rows make more tasks, as :func:`partitions_for` says.
    """

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*values) if values else rows.select(*keys).distinct()

    part = F.pmod(F.xxhash64(*keys), F.lit(HASH_PARTS))
    counts = df.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    largest = F.slice(F.sort_array(F.collect_list(F.struct("n", "part")), asc=False), 1, LARGE_SHARE)
    rows, found = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), largest).first()
    large = [p for n, p in found if n * LARGE_SHARE > rows]
    needed = partitions_for(rows)
    by = [needed, *keys] if needed > df.sparkSession.sparkContext.defaultParallelism else keys
    spread = grouped(df.where(~part.isin(large)).repartition(*by))
    return grouped(df.where(part.isin(large))).union(spread) if large else spread


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row for each combination of ``keys``: the first by ``order``, then by the other columns.

    All columns count ascending, with nulls after values; null keys are equal.
    """
    rest = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    ranked = F.struct(*[part for i, c in enumerate(rest) for part in (F.col(c).isNull().alias(f"_{i}"), F.col(c))])
    first = group_rows(df, keys, F.min(ranked).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col("_first").getField(c).alias(c) for c in df.columns])


def most_frequent(df: DataFrame, column: str | Column, name: str, count_name: str) -> DataFrame:
    """The commonest value of ``column`` (null is a value too) and its count.

    One partial aggregate, then a top-1 that keeps only the best row per
    partition.  Equal counts are settled by the value, ascending, nulls first.
    """
    c = F.col(column) if isinstance(column, str) else column
    counts = df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(name).asc_nulls_first()).limit(1)
