"""Jobs that write the star schema into a :class:`~dimwright.sources.store.TableStore`.

A build validates the feed (nothing reaches the store when a load rule is
broken), writes its distinct rows once under the checkpoint directory when
there is a fact table to build, numbers the members of all dimensions, writes the
dimensions into a new build folder, reads
them back for the fact lookups, writes the fact table, and only then commits
the whole set.  A reader therefore never pairs a fact table with dimensions
of another run, and a failed or stopped build leaves the previous set
current; rerunning simply starts a new build.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimwright.plans.star import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_TABLE,
    Dimension,
    WAREHOUSE_TABLES,
    dimension_table,
    build_fact,
    join_star,
    numbered_members,
    positioned_rows,
    validate_staging,
)
from dimwright.sources.store import TableStore, new_build_id

# What a dimension built by itself asks of the feed; a whole set of tables asks for every load rule.
CHECKED_COLUMNS = {"dim_brand": ("brand_name",), "dim_os": ("os",)}

COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)

REFRESH_SCHEMA = "table_name string, kept long, added long"


@dataclass
class BuildResult:
    """What one build wrote: its id, row counts, and the tables read back."""

    build_id: str
    counts: dict[str, int]
    tables: dict[str, DataFrame]

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.counts.items()), COUNTS_SCHEMA)


def publish_star(
    staging: DataFrame,
    store: TableStore,
    dimension_tables: list[str] | None = None,
    fact_table: str | None = FACT_TABLE,
    null_safe: bool = False,
    broadcast_limit: int | None = None,
) -> BuildResult:
    """Build and commit the named dimensions and, optionally, a fact table.

    ``dimension_tables`` defaults to all eight; a child dimension brings its
    parent along.  A fact table always brings all eight dimensions, since
    its keys point into them.  ``null_safe`` builds the fact table in which
    a missing attribute matches the dimension member holding a null.
    Dimensions named without a fact table answer for their own columns only.
    """
    wanted = list(DIMENSION_TABLES if (dimension_tables is None or fact_table) else dimension_tables)
    for t in list(wanted):
        parent = next(d.parent for d in DIMENSIONS if d.table == t)
        if parent and parent not in wanted:
            wanted.append(parent)

    if dimension_tables is None or fact_table:
        validate_staging(staging)
    else:
        validate_staging(staging, [c for t in wanted for c in CHECKED_COLUMNS.get(t, ())])
    # Members need no copy of the feed; a fact table numbers its distinct rows.
    rows = positioned_rows(staging) if fact_table else staging
    numbered = numbered_members(rows, [d for d in DIMENSIONS if d.table in wanted])
    build_id = new_build_id()
    written: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def stage(dim: Dimension) -> tuple[str, DataFrame, int]:
        df = store.stage(build_id, dim.table, dimension_table(numbered, dim, written, broadcast_limit, counts))
        return dim.table, df, df.count()

    # Dimensions are independent writes of the numbered members: submit them
    # together so the scheduler runs them side by side; a child starts as soon
    # as its parent is written.
    with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
        pending = {d.table: pool.submit(stage, d) for d in DIMENSIONS if d.table in wanted and d.parent is None}
        for child in [d for d in DIMENSIONS if d.table in wanted and d.parent is not None]:
            _, written[child.parent], counts[child.parent] = pending.pop(child.parent).result()
            pending[child.table] = pool.submit(stage, child)
        for future in pending.values():
            name, df, n = future.result()
            written[name], counts[name] = df, n
    if fact_table:
        fact = build_fact(rows, written, null_safe=null_safe, broadcast_limit=broadcast_limit, sizes=counts)
        written[fact_table] = store.stage(build_id, fact_table, fact)
        counts[fact_table] = written[fact_table].count()
    ordered = {t: counts[t] for t in [d.table for d in DIMENSIONS] + [fact_table] if t in counts}
    store.commit(build_id, ordered)
    return BuildResult(build_id, ordered, {t: written[t] for t in ordered})


def build_warehouse(staging: DataFrame, store: TableStore, broadcast_limit: int | None = None) -> BuildResult:
    """Rebuild all nine tables of the phone star as one committed set."""
    return publish_star(staging, store, broadcast_limit=broadcast_limit)


def refresh_warehouse(delivery: DataFrame, store: TableStore, broadcast_limit: int | None = None) -> DataFrame:
    """Add the listings of ``delivery`` to the newest warehouse, keeping every id given out.

    Returns table_name, kept (rows before) and added.  Members and fact rows
    that are stored already, nulls equal, add nothing, so a delivery may come
    twice.  New ones get ids above the largest stored one, with gaps.  Only
    new rows are written; they become visible together with the stored ones.
    A delivery that breaks a load rule is refused before anything is written.
    Run one refresh at a time: of two that start from the same build, readers
    see the one committed last.
    """
    validate_staging(delivery)
    base = store.latest_build(WAREHOUSE_TABLES)
    stored = store.read_set(WAREHOUSE_TABLES, base)
    rows = positioned_rows(delivery)
    numbered = numbered_members(rows, DIMENSIONS)
    build_id = new_build_id()
    kept = {t: stored[t].count() for t in WAREHOUSE_TABLES}
    added: dict[str, int] = {}
    current: dict[str, DataFrame] = {}

    def add(table: str, key: str, candidates: DataFrame) -> None:
        new = store.stage(build_id, table, _unstored(candidates, stored[table], key))
        added[table] = new.count()
        current[table] = stored[table].unionByName(new)

    for dim in sorted(DIMENSIONS, key=lambda d: d.parent is not None):  # a child takes its parent's keys
        add(dim.table, dim.key, dimension_table(numbered, dim, current, broadcast_limit))
    sizes = {t: kept[t] + added[t] for t in DIMENSION_TABLES}
    add(FACT_TABLE, "smartphone_id", build_fact(rows, current, broadcast_limit=broadcast_limit, sizes=sizes))
    store.commit(build_id, {t: kept[t] + added[t] for t in WAREHOUSE_TABLES}, extends=base)
    return store.spark.createDataFrame([(t, kept[t], added[t]) for t in WAREHOUSE_TABLES], REFRESH_SCHEMA)


def _unstored(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The candidates whose values no stored row has, with ids above all stored ones."""
    values = [c for c in candidates.columns if c != key]
    known = stored.select(F.xxhash64(*values).alias("_hash"), F.struct(*values).alias("_values"))
    # In a struct, nulls are equal.  With the hash first, few rows are told apart value by value.
    same = (F.xxhash64(*values) == F.col("_hash")) & (F.struct(*values) == F.col("_values"))
    last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return candidates.join(known, same, "left_anti").withColumn(key, F.col(key) + F.lit(last).cast("long"))


def open_warehouse(store: TableStore) -> dict[str, DataFrame]:
    """The nine tables of the newest committed build holding all of them."""
    return store.read_set(WAREHOUSE_TABLES)


def warehouse_rows(
    store: TableStore, broadcast_limit: int | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The newest warehouse's fact rows joined back to their dimension attributes.

    ``columns`` limits the result to those star columns and joins only the
    dimensions that hold them.
    """
    return join_star(open_warehouse(store), broadcast_limit, columns)


def _counts_sql(tables: list[str]) -> str:
    from dimwright.plans.star import DIMENSION_BY_TABLE, STAR_ROWS_SQL

    parts = []
    for t in tables:
        if t == FACT_TABLE:
            parts.append(f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM ({STAR_ROWS_SQL})) AS row_count")
        else:
            cols = ", ".join(DIMENSION_BY_TABLE[t].staging_columns)
            parts.append(
                f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM smartphones)) AS row_count"
            )
    return "\nUNION ALL ".join(parts)


# Reference SQL for the row counts a build reports: one per distinct member
# tuple in each dimension, one per distinct complete row in the fact table.
WAREHOUSE_COUNTS_SQL = _counts_sql(WAREHOUSE_TABLES)
DIMENSION_COUNTS_SQL = _counts_sql(DIMENSION_TABLES)
