"""Join helpers: size-checked broadcasts and natural-key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimwright.operators import aggregates

# Largest join side that is still broadcast, in rows and in bytes of values.
# Every executor receives and holds a broadcast side.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20
# Session setting that overrides the row limit.
BROADCAST_ROW_LIMIT_CONF = "spark.dimwright.broadcastRowLimit"


def broadcast_row_limit(df: DataFrame) -> int:
    """The session's broadcast row limit, or :data:`BROADCAST_ROW_LIMIT`."""
    value = df.sparkSession.conf.get(BROADCAST_ROW_LIMIT_CONF, None)
    return int(value) if value else BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, limit: int | None = None, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it is small in rows and in bytes.

    ``limit`` bounds the rows and defaults to :func:`broadcast_row_limit`;
    the values, texts at their full length, may take
    :data:`BROADCAST_BYTE_LIMIT`.  ``rows`` is the row count when the caller
    already knows it.  What is not known is measured in one aggregate
    (cheap for written tables).  Above a limit the side is left as it is and
    Spark plans a shuffled join, which adaptive execution can still split
    when one key is hot.
    """
    bound = broadcast_row_limit(df) if limit is None else limit
    if rows is not None and rows > bound:
        return df
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    text_bytes = 0
    if rows is None or texts:
        lengths = [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) for c in texts]
        rows, *sums = df.agg(F.count(F.lit(1)), *lengths).first()
        text_bytes = sum(sums)
    return F.broadcast(df) if rows <= bound and text_bytes + 8 * rows * len(df.columns) <= BROADCAST_BYTE_LIMIT else df


def dealt_by_key(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], rows: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides of a shuffled join, dealt by key into parts that a task can sort.

    ``rows`` is the row count of ``left``.  More rows make more parts.
    Sides too small to keep all cores busy that way stay as they are.
    """
    needed = aggregates.partitions_for(rows)
    if needed <= left.sparkSession.sparkContext.defaultParallelism:
        return left, right
    return left.repartition(needed, *left_keys), right.repartition(needed, *right_keys)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    pairs: Sequence[tuple[str, str]],
    null_safe: bool = False,
    broadcast_limit: int | None = None,
    dim_rows: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Attach ``dim[key]`` to each row of ``df`` whose natural key matches.

    ``pairs`` maps columns of ``df`` to attribute columns of ``dim``.  Rows
    without a match are dropped (inner join).  With ``null_safe`` a null
    matches a null (``<=>``); otherwise a null never matches, as SQL ``=``.
    Each natural key is held by at most one dimension member, so matched rows
    are never multiplied.  With ``rows``, the row count of ``df`` or a little
    more, a join that shuffles goes by :func:`dealt_by_key`.
    """
    renamed = [(lc, f"_dw_{rc}") for lc, rc in pairs]
    members = dim.select(F.col(key), *[F.col(rc).alias(f"_dw_{rc}") for _, rc in pairs])
    side = broadcast_if_small(members, broadcast_limit, dim_rows)
    if side is members and rows is not None:
        if null_safe:  # in a struct, nulls are equal, so that one column is the whole key
            values = [F.struct(*[F.col(pair[i]).alias(f"_{n}") for n, pair in enumerate(renamed)]) for i in (0, 1)]
            df, side = df.withColumn("_dw_left", values[0]), side.select(key, values[1].alias("_dw_right"))
            renamed, null_safe = [("_dw_left", "_dw_right")], False
        df, side = dealt_by_key(df, side, [lc for lc, _ in renamed], [rc for _, rc in renamed], rows)
    cond: Column | None = None
    for lc, rc in renamed:
        term = F.col(lc).eqNullSafe(F.col(rc)) if null_safe else F.col(lc) == F.col(rc)
        cond = term if cond is None else cond & term
    return df.join(side, cond, "inner").drop("_dw_left", *[rc for _, rc in renamed])
