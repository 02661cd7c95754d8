"""Dense surrogate keys and global ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` and ``rank()`` over an unpartitioned
window move every row into one task.  The operators here keep the work
spread out:

* :func:`positioned` writes rows once with their write partition and
  position; :func:`dense_ids` numbers them 1..n (per group) from those stored
  values, per-partition counts and a running offset over the partitions;
  :func:`with_dense_ids` does both.
* :func:`rank_by` ranks rows by one column (per group) through the distinct
  values, range-partitioned, with running counts inside each range and
  offsets across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimwright.session import materialize

PART = "_dw_part"
POS = "_dw_pos"
_FIRST = "_dw_first"
_OFFSET = "_dw_offset"


def positioned(df: DataFrame, group_by: Sequence[str | Column] = (), label: str = "ids") -> DataFrame:
    """Write ``df`` once with each row's write partition and position in it.

    Rows are first sorted within their partition by ``group_by`` (a local
    sort, no shuffle), so rows sharing those values sit next to each other.
    The two columns, ``_dw_part`` and ``_dw_pos``, are stored in the files:
    ids derived from them do not depend on how the files are later split
    into read partitions.
    """
    ordered = df.sortWithinPartitions(*group_by) if group_by else df
    tagged = ordered.select("*", F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(POS))
    return materialize(tagged.withColumn(POS, F.col(POS) - F.shiftleft(F.col(PART).cast("long"), 33)), label)


def dense_ids(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Number the rows of a :func:`positioned` table 1..n (per value of ``by``).

    ``df`` may be a filtered read, provided the rows it keeps of each write
    partition (and ``by`` value) are contiguous there, as :func:`positioned`
    arranges when sorting by the filter or group key.  One aggregate gives,
    per write partition, the row count and first position; a running sum
    over that table gives each partition's offset.  It has one row per
    partition, and is broadcast; with ``by`` it has one per partition and
    value, which has no bound, and Spark picks the join.
    """
    keys = list(by)
    stats = df.groupBy(*keys, PART).agg(F.count(F.lit(1)).alias("_n"), F.min(POS).alias(_FIRST))
    offsets = stats.select(
        *keys,
        PART,
        _FIRST,
        (F.sum("_n").over(Window.partitionBy(*keys).orderBy(PART)) - F.col("_n")).alias(_OFFSET),
    )
    return (
        df.join(offsets if keys else F.broadcast(offsets), [*keys, PART])
        .withColumn(name, (F.col(_OFFSET) + F.col(POS) - F.col(_FIRST) + 1).cast("long"))
        .drop(PART, POS, _FIRST, _OFFSET)
    )


def with_dense_ids(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` holding distinct integers 1..n (per value of ``by``); assignment unspecified."""
    return dense_ids(positioned(df, by), name, by)


def rank_by(
    df: DataFrame,
    column: str,
    name: str,
    descending: bool = True,
    buckets: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows whose ``column`` comes strictly first.

    With ``by``, rows are ranked within each group of those columns (a null
    group value is a group of its own, as in SQL ``PARTITION BY``).  Equal
    values share a rank and the next rank leaves a gap, as SQL ``RANK`` does.
    Nulls rank after every value of their group and share 1 + the number of
    its non-null values.

    The distinct (group, value) pairs are counted with a partial aggregate
    (a value or group holding a third of all rows costs one row per map
    task), range partitioned into ``buckets`` slices ordered by group and
    value, and each value's rank is the rows of its group in earlier slices
    plus the rows ahead of it in its own slice.  No task ever holds a whole
    group unless the group's distinct values fit in one slice.
    """
    spark = df.sparkSession
    keys = list(by)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order: Column = F.col(column).desc() if descending else F.col(column).asc()
    values = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(
        values.repartitionByRange(n_buckets, *[F.col(k).asc_nulls_first() for k in keys], order).withColumn(
            "_b", F.spark_partition_id()
        ),
        "rank",
    )
    # One row per (group, slice): at most slices + groups rows.
    group_slices = ranged.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    offsets = group_slices.select(
        *keys, "_b", (F.sum("_bn").over(Window.partitionBy(*keys).orderBy("_b")) - F.col("_bn")).alias("_before")
    )
    within = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sliced = _join_null_safe(ranged, offsets if keys else F.broadcast(offsets), keys + ["_b"])
    ranks = sliced.select(
        *keys,
        column,
        (F.col("_before") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1).cast("long").alias(name),
    )
    cols = [F.col(c) for c in df.columns]
    valued = _join_null_safe(df.where(F.col(column).isNotNull()), ranks, keys + [column]).select(*cols, name)
    # Rows without a value need no value lookup: keeping them out of that join
    # stops a large null group from landing in a single shuffle partition.
    missing = df.where(F.col(column).isNull())
    if not keys:
        non_null = ranged.agg(F.coalesce(F.sum("_n"), F.lit(0)))
        return valued.unionByName(missing.select(*cols, (non_null.scalar() + 1).cast("long").alias(name)))
    totals = ranged.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    last = _join_null_safe(missing, totals, keys, "left").select(
        *cols, (F.coalesce(F.col("_total"), F.lit(0)) + 1).cast("long").alias(name)
    )
    return valued.unionByName(last)


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the named columns, a null matching a null; keeps the left copies of them."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond: Column | None = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])
