"""Build the phone star schema: eight dimensions and one fact table.

The staging feed is reduced once to its distinct rows (with how many copies
of each arrived), written under the checkpoint directory and validated;
every later step reads just the columns it needs from that table:

* each dimension groups its own columns to its member tuples and numbers
  them 1..n;
* the model dimension takes its brand ids from the brand dimension of the
  same build (a snowflake edge);
* the fact table numbers the distinct rows whose 19 attributes are all
  present and looks up one key per dimension.

Dimensions read every distinct staging row, so they keep members that no
fact row uses.  Small dimensions are broadcast to the fact lookups after a
row-count check; a dimension above the limit (the model dimension grows with
the feed) is joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.functions.columns import all_present
from dimwright.operators.aggregates import group_rows
from dimwright.operators.joins import broadcast_if_small, dealt_by_key, lookup_key
from dimwright.operators.keys import dense_ids, positioned, with_dense_ids
from dimwright.sources.tables import ATTRIBUTE_COLUMNS, STAGING_COLUMNS


@dataclass(frozen=True)
class Dimension:
    """How one dimension is derived from staging.

    ``columns`` pairs each staging column with its name in the dimension.
    ``parent`` names a dimension whose key replaces the parent's natural
    columns (for the model dimension: the brand).
    """

    table: str
    key: str
    columns: tuple[tuple[str, str], ...]
    parent: str | None = None

    @property
    def staging_columns(self) -> list[str]:
        return [s for s, _ in self.columns]

    @property
    def dimension_columns(self) -> list[str]:
        return [d for _, d in self.columns]


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("dim_brand", "brand_id", (("brand_name", "brand_name"),)),
    Dimension("dim_model", "model_id", (("model", "model_name"), ("brand_name", "brand_name")), parent="dim_brand"),
    Dimension(
        "dim_processor",
        "processor_id",
        (("processor_brand", "processor_brand"), ("num_cores", "num_cores"), ("processor_speed", "processor_speed")),
    ),
    Dimension(
        "dim_battery",
        "battery_id",
        (
            ("battery_capacity", "battery_capacity"),
            ("fast_charging_available", "fast_charging_available"),
            ("fast_charging", "fast_charging"),
        ),
    ),
    Dimension(
        "dim_memory",
        "memory_id",
        (
            ("ram_capacity", "ram_capacity"),
            ("extended_memory_available", "extended_memory_available"),
            ("internal_memory", "internal_memory"),
        ),
    ),
    Dimension(
        "dim_display",
        "display_id",
        (
            ("screen_size", "screen_size"),
            ("refresh_rate", "refresh_rate"),
            ("resolution_height", "resolution_height"),
            ("resolution_width", "resolution_width"),
        ),
    ),
    Dimension(
        "dim_camera",
        "camera_id",
        (
            ("num_rear_cameras", "num_rear_cameras"),
            ("primary_camera_rear", "primary_camera_rear"),
            ("primary_camera_front", "primary_camera_front"),
        ),
    ),
    Dimension("dim_os", "os_id", (("os", "os"),)),
)

DIMENSION_BY_TABLE: dict[str, Dimension] = {d.table: d for d in DIMENSIONS}
DIMENSION_TABLES: list[str] = [d.table for d in DIMENSIONS]
FACT_TABLE = "fact_smartphones"
WAREHOUSE_TABLES: list[str] = DIMENSION_TABLES + [FACT_TABLE]
FACT_COLUMNS: list[str] = ["smartphone_id"] + [d.key for d in DIMENSIONS] + ["price", "avg_rating", "is_5G"]

# Staging columns that must never be null, and text columns with their
# declared maximum length in characters.
REQUIRED_COLUMNS: tuple[str, ...] = ("brand_name", "os")
TEXT_LIMITS: dict[str, int] = {"brand_name": 100, "model": 100, "processor_brand": 100, "os": 100}


class StagingRejected(ValueError):
    """The staging feed breaks a load rule; nothing was written."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        detail = ", ".join(f"{k}={v}" for k, v in self.violations.items())
        super().__init__(f"staging rejected: {detail}")


def staging_rule_columns(columns: Collection[str] = tuple(TEXT_LIMITS)) -> dict[str, F.Column]:
    """Per load rule on one of ``columns``, a boolean column that is true on a breaking row."""
    rules: dict[str, F.Column] = {}
    for c in [c for c in REQUIRED_COLUMNS if c in columns]:
        rules[f"null_{c}"] = F.col(c).isNull()
    for c, limit in [(c, n) for c, n in TEXT_LIMITS.items() if c in columns]:
        rules[f"long_{c}"] = F.coalesce(F.char_length(c) > limit, F.lit(False))
    return rules


def rule_counts(df: DataFrame, columns: Collection[str] = tuple(TEXT_LIMITS)) -> DataFrame:
    """One row: for each load rule on one of ``columns``, the rows breaking it."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in staging_rule_columns(columns).items()])


def staging_violations(staging: DataFrame) -> DataFrame:
    """One row per broken rule: rule and violations (rows breaking it, repeats counted)."""
    names = list(staging_rule_columns())
    stacked = rule_counts(staging).select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in names])
        ).alias("r")
    ).select("r.*")
    return stacked.where(F.col("violations") > 0)


def validate_staging(staging: DataFrame, columns: Collection[str] = tuple(TEXT_LIMITS)) -> None:
    """Raise :class:`StagingRejected` when any load rule on one of ``columns`` is broken.

    One aggregate over the checked columns; the single result row is all
    that reaches the driver.
    """
    if not columns:
        return
    row = rule_counts(staging, columns).first()
    broken = {k: int(v) for k, v in row.asDict().items() if v}
    if broken:
        raise StagingRejected(broken)


def distinct_staging_rows(staging: DataFrame) -> DataFrame:
    """Distinct staging rows (nulls equal) with ``copies``, the rows equal to each."""
    return group_rows(staging, STAGING_COLUMNS, F.count(F.lit(1)).alias("copies"))


def complete_rows(staging: DataFrame) -> DataFrame:
    """Staging rows with all 19 attributes present, repeats kept, named as in the star.

    Enough for anything that ignores repeats (minimum, maximum, distinct
    values), and cheaper than :func:`fact_rows` since it needs no shuffle.
    """
    return staging.where(all_present(ATTRIBUTE_COLUMNS)).withColumnsRenamed(
        {"model": "model_name", "five_g_or_not": "is_5G"}
    )


def fact_rows(staging: DataFrame) -> DataFrame:
    """The denormalized star: one row per distinct complete staging row.

    Equal to joining the fact table back to its eight dimensions (reports
    never output keys, so they can start here and skip the key lookups).
    Columns follow staging, with ``model`` named ``model_name`` and
    ``five_g_or_not`` named ``is_5G``.
    """
    rows = complete_rows(staging)
    return group_rows(rows, rows.columns)


STAR_ROW_COLUMNS: list[str] = [
    {"model": "model_name", "five_g_or_not": "is_5G"}.get(c, c) for c in STAGING_COLUMNS
]


def join_star(
    tables: Mapping[str, DataFrame],
    broadcast_limit: int | None = None,
    columns: list[str] | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Attach dimension attributes to the fact rows of a built star.

    With ``columns`` (names from :data:`STAR_ROW_COLUMNS`), only the
    dimensions holding those columns are joined: every fact key has its
    member, so skipping a dimension never changes the rows.  ``sizes`` gives
    the dimensions' row counts where they are known.
    """
    wanted = columns or STAR_ROW_COLUMNS
    out = tables[FACT_TABLE]
    for dim in DIMENSIONS:
        own = [d for d in dim.dimension_columns if not (dim.parent and d in DIMENSION_BY_TABLE[dim.parent].dimension_columns)]
        if not set(own) & set(wanted):
            continue
        d = tables[dim.table]
        if dim.parent:
            d = d.drop(DIMENSION_BY_TABLE[dim.parent].key)
        side = broadcast_if_small(d, broadcast_limit, (sizes or {}).get(dim.table))
        if side is d:
            out, side = dealt_by_key(out, side, [dim.key], [dim.key], tables[FACT_TABLE].count())
        out = out.join(side, dim.key, "inner")
    return out.select(*wanted)


# Stored flag on the written distinct rows: 1 when an attribute is missing.
INCOMPLETE = "_dw_incomplete"

# Every staging column some dimension holds, in staging order.
MEMBER_COLUMNS: list[str] = [c for c in STAGING_COLUMNS if any(c in d.staging_columns for d in DIMENSIONS)]


def numbered_members(rows: DataFrame, dims: list[Dimension]) -> DataFrame:
    """The distinct member tuples of several dimensions, numbered 1..n per dimension.

    Each dimension reads and groups its own few columns, so a task holds
    narrow members and never a copy of a row for each dimension.
    ``_dimension`` tells the dimensions apart and ``_member_id`` is the key.
    The members are written once under the checkpoint directory before
    numbering, so every dimension cut from them sees the same ids.
    """
    types = {f.name: f.dataType for f in rows.schema}

    def members(dim: Dimension) -> DataFrame:
        columns = [F.col(c) if c in dim.staging_columns else F.lit(None).cast(types[c]).alias(c) for c in MEMBER_COLUMNS]
        return rows.select(*dim.staging_columns).distinct().select(F.lit(dim.table).alias("_dimension"), *columns)

    return with_dense_ids(reduce(DataFrame.union, map(members, dims)), "_member_id", by=["_dimension"])


def positioned_rows(staging: DataFrame) -> DataFrame:
    """The distinct staging rows, written once, complete rows first in each partition.

    Sorting complete rows ahead of incomplete ones (a local sort on one
    small integer) lets the fact table number the complete rows straight
    from their stored positions; the stored flag ``_dw_incomplete`` lets it
    select them without reading the 19 attribute columns.
    """
    flagged = distinct_staging_rows(staging).withColumn(INCOMPLETE, (~all_present(ATTRIBUTE_COLUMNS)).cast("int"))
    return positioned(flagged, [INCOMPLETE], "distinct-rows")


def dimension_table(
    numbered: DataFrame,
    dim: Dimension,
    built: Mapping[str, DataFrame],
    broadcast_limit: int | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """One dimension cut from :func:`numbered_members`; a child takes its parent's key."""
    table = numbered.where(F.col("_dimension") == dim.table).select(
        F.col("_member_id").alias(dim.key), *[F.col(s).alias(d) for s, d in dim.columns]
    )
    if dim.parent is None:
        return table
    parent = DIMENSION_BY_TABLE[dim.parent]
    parent_cols = parent.dimension_columns
    linked = lookup_key(
        table,
        built[dim.parent],
        parent.key,
        [(c, c) for c in parent_cols],
        broadcast_limit=broadcast_limit,
        dim_rows=(sizes or {}).get(dim.parent),
    )
    own = [c for c in dim.dimension_columns if c not in parent_cols]
    return linked.select(dim.key, *own, parent.key)


def build_fact(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    null_safe: bool = False,
    broadcast_limit: int | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Fact rows with eight dimension keys and three measures.

    ``rows`` is :func:`positioned_rows` of the staging feed.  By default
    only rows with all 19 attributes present get a fact row, since a null
    never equals a dimension member; with ``null_safe`` a null matches the
    member holding a null and every distinct row is kept.  With ``sizes``, the
    dimensions' row counts, the largest is looked up last: a lookup that
    shuffles the rows then moves and sorts keys, not the attributes they stand for.
    """
    source = rows if null_safe else rows.where(F.col(INCOMPLETE) == 0)
    fact = dense_ids(source.drop("copies", INCOMPLETE), "smartphone_id")
    n = rows.count()
    for dim in sorted(DIMENSIONS, key=lambda d: (sizes or {}).get(d.table, 0)):  # no parent is larger than its child
        table = dimensions[dim.table]
        if dim.parent:
            parent = DIMENSION_BY_TABLE[dim.parent]
            pairs = [(s, d) for s, d in dim.columns if d not in parent.dimension_columns]
            pairs.append((parent.key, parent.key))
        else:
            pairs = list(dim.columns)
        fact = lookup_key(
            fact,
            table,
            dim.key,
            pairs,
            null_safe=null_safe,
            broadcast_limit=broadcast_limit,
            dim_rows=(sizes or {}).get(dim.table),
            rows=n,
        )
    return fact.select(
        "smartphone_id",
        *[d.key for d in DIMENSIONS],
        "price",
        "avg_rating",
        F.col("five_g_or_not").alias("is_5G"),
    )


def _star_rows_sql() -> str:
    attrs = " AND ".join(f"{c} IS NOT NULL" for c in ATTRIBUTE_COLUMNS)
    cols = ", ".join(
        {"model": "model AS model_name", "five_g_or_not": 'five_g_or_not AS "is_5G"'}.get(c, c) for c in STAGING_COLUMNS
    )
    return f"SELECT DISTINCT {cols} FROM smartphones WHERE {attrs}"


# Reference SQL (DuckDB) for the denormalized star: distinct staging rows with
# all 19 attributes present, model and 5G flag renamed.
STAR_ROWS_SQL = _star_rows_sql()
