"""Names in a database for the tables of a committed build.

Each name is a view of its own, but all of them follow one further view that
says which build is current.  Publishing a newer build first makes its files
known and then replaces that one view, so all names switch together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dimwright.sources.store import TableStore

BUILD = "build_part"
CURRENT = "current_build"


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def name_tables(store: TableStore, tables: Iterable[str], database: str) -> dict[str, DataFrame]:
    """Let ``database`` name these tables of the newest committed build, and return them read by name.

    The database is made if it is missing, and a second one, ``<database>_builds``,
    holds where builds lie.  A build that was published before is not read or
    written again.  Names outlive the session where it has a metastore.
    """
    spark, names = store.spark, list(tables)
    build_id = store.latest_build(names)
    parts, found = store.parts(build_id), store.read_set(names, build_id)
    builds = f"{database}_builds"
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    for name in (database, builds):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(name)}")
    for name in names:
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in found[name].schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quoted(builds, name)} ({columns}, {BUILD} string) "
            f"USING parquet PARTITIONED BY ({BUILD}) LOCATION {text(f'{store.root}/named/{name}')}"
        )
        places = " ".join(f"PARTITION ({BUILD} = {text(part)}) LOCATION {text(store.build_path(part, name))}" for part in parts)
        spark.sql(f"ALTER TABLE {_quoted(builds, name)} ADD IF NOT EXISTS {places}")
    current = ", ".join(text(part) for part in parts)
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(builds, CURRENT)} AS SELECT array({current}) AS parts")
    for name in names:
        columns = ", ".join(_quoted(c) for c in found[name].columns)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quoted(database, name)} AS SELECT {columns} FROM {_quoted(builds, name)} "
            f"WHERE array_contains((SELECT parts FROM {_quoted(builds, CURRENT)}), {BUILD})"
        )
    return {name: spark.table(_quoted(database, name)) for name in names}
