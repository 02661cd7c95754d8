"""Constraint checks as distributed jobs.

Each check returns the offending rows or groups as a DataFrame; an empty
result means the constraint holds.  Counting uses partial aggregation, so a
key repeated in a third of all rows still costs one row per map task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimwright.operators.joins import broadcast_if_small


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_primary_key(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values that are null or held by more than one row, with their row count."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(_any_null(cols) | (F.col(count_name) > 1))


def check_unique(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Non-null values held by more than one row."""
    counts = df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def rows_with_bad_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row whose key is null or shared with another row.

    The repeated keys are an aggregate, not a stored table, so counting them
    first would compute them twice; adaptive execution measures them at run
    time instead and broadcasts them when small, else shuffles.
    """
    repeated = check_unique(df, cols).select(*cols)
    dup_rows = df.join(repeated, list(cols), "left_semi")
    return df.where(_any_null(cols)).unionByName(dup_rows)


def check_foreign_key(
    child: DataFrame,
    parent: DataFrame,
    child_cols: Sequence[str],
    parent_cols: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Child rows whose non-null key matches no parent row; a null key is legal.

    Parent keys are not de-duplicated (an anti join ignores repeats), so the
    size check counts a plain projection of the parent, which Parquet
    footers answer without reading data.
    """
    keys = parent.select(*[F.col(p).alias(c) for c, p in zip(child_cols, parent_cols)])
    present = child
    for c in child_cols:
        present = present.where(F.col(c).isNotNull())
    return present.join(broadcast_if_small(keys, limit), list(child_cols), "left_anti")


def check_text_length(df: DataFrame, id_col: str, cols: Sequence[str], max_chars: int) -> DataFrame:
    """One row per (row, column) whose text is longer than ``max_chars`` code points.

    Columns: ``id_col``, column_name, length.  Nulls are never reported.
    """
    parts = [
        df.where(F.char_length(c) > max_chars).select(
            F.col(id_col),
            F.lit(c).alias("column_name"),
            F.char_length(c).cast("int").alias("length"),
        )
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_convertible(df: DataFrame, id_col: str, schema: T.StructType) -> DataFrame:
    """One row per (row, column) whose non-null value does not convert to the declared type.

    Columns: ``id_col``, column_name, value (the raw value as text).  Uses
    ``try_cast``, so a bad value is reported instead of failing the job.
    """
    parts = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        raw = F.col(field.name)
        bad = raw.isNotNull() & raw.try_cast(field.dataType).isNull()
        parts.append(
            df.where(bad).select(
                F.col(id_col), F.lit(field.name).alias("column_name"), raw.cast("string").alias("value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, in its order, converted to its types (after :func:`check_convertible`)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
