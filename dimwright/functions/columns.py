"""Column expressions.

All of these are built-in Spark expressions and stay inside whole-stage code
generation, except :func:`fold_text`, an Arrow-batched pandas UDF that callers
apply to distinct values only.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_mean(col: str | Column) -> Column:
    """Mean of an integer or decimal column over its non-null values.

    The sum is exact (``bigint`` or ``decimal``) and is divided once, as a
    double, by the count, so the result does not depend on how rows are
    partitioned or in which order partial sums are merged.  Null when there
    are no values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def decimal_mean(col: str | Column, scale: int = 10) -> Column:
    """Mean of a double column whose values carry few decimals.

    Values are summed as ``decimal(38, scale)``, exactly and independent of
    summation order, then divided once by the count.  Suitable for ratings
    or sizes given to a handful of decimals.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c.cast(T.DecimalType(38, scale))).cast("double"), F.count(c))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """True division that gives null for a null or zero divisor instead of failing."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def bin_values(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Half-open bins: label i covers ``edges[i-1] <= v < edges[i]``.

    ``labels`` has one more entry than ``edges``; values at or above the last
    edge, and nulls, take the last label, as a searched ``CASE`` with an
    ``ELSE`` does.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for edge, label in zip(edges, labels):
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


def concat_label(cols: Sequence[str | Column], sep: str) -> Column:
    """Values as plain text joined by ``sep``; null if any value is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(*parts)


def all_present(cols: Sequence[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_count(cols: Sequence[str]) -> Column:
    """How many of the listed columns are null, as an int."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNull().cast("int")
    return total


def text_equals(column: str | Column, value: str | Column | None, collation: str | None = None) -> Column:
    """Whether a text equals ``value``: exactly, or as ``collation`` compares (UNICODE_CI_AI: case and accents aside).

    An exact comparison reaches the file scan as a pushed-down filter; one by
    collation runs on the rows read.
    """
    text, wanted = F.col(column) if isinstance(column, str) else column, value if isinstance(value, Column) else F.lit(value)
    return text == wanted if collation is None else F.collate(text, collation) == F.collate(wanted.cast("string"), collation)


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.strip())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def trim_text(values: pd.Series) -> pd.Series:
    """Drop white space of any kind at both ends, as :func:`fold_text` does."""
    return values.map(str.strip, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Trim, decompose to NFKD, drop combining marks, lower-case.

    Spark has no Unicode decomposition function, so this runs in Python on
    Arrow batches.  Apply it after reducing a column to its distinct values.
    """
    return values.map(_fold, na_action="ignore")
