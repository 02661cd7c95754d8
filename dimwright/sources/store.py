"""A folder of Parquet tables published as consistent sets.

Each publication writes its tables into a new folder, ``builds/<build_id>/``,
and only then appends one commit record to ``_commits/``.  A reader resolves a
table through the newest commit that holds it, so readers see either the
previous set or the new one, never a mix, and a publication that fails half
way is never seen.  A build may extend an earlier one: it then writes only the
new rows, and readers get those of both.  Nothing is overwritten or deleted: earlier builds stay on
disk until an operator removes them.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("build_id", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("committed_at", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)


def new_build_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned table sets under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def build_path(self, build_id: str, table: str) -> str:
        return f"{self.root}/builds/{build_id}/{table}"

    def stage(self, build_id: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted build and return it read back."""
        path = self.build_path(build_id, table)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, build_id: str, counts: Mapping[str, int], extends: str | None = None) -> None:
        """Make the staged tables of ``build_id`` visible to readers, all at once.

        With ``extends``, a committed build that has the same tables, their
        rows belong to the new set too.
        """
        parts = [*(self.parts(extends) if extends else []), build_id]
        committed_at = datetime.datetime.now(datetime.UTC).isoformat(timespec="microseconds")
        record = self.spark.createDataFrame([(build_id, list(counts), dict(counts), committed_at, parts)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{build_id}")

    def publish(self, tables: Mapping[str, DataFrame], build_id: str | None = None) -> dict[str, int]:
        """Write every table, then commit them together; returns row counts.

        Row counts are read back from the written files, whose Parquet footers
        hold them, so counting does not recompute the inputs.
        """
        build_id = build_id or new_build_id()
        counts = {name: self.stage(build_id, name, df).count() for name, df in tables.items()}
        self.commit(build_id, counts)
        return counts

    def _commits(self) -> DataFrame:
        return (
            self.spark.read.schema(_COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(f"{self.root}/_commits")
        )

    def latest_build(self, tables: Iterable[str]) -> str:
        """The newest committed build that holds all of ``tables``."""
        wanted = list(tables)
        cond = F.lit(True)
        for name in wanted:
            cond = cond & F.array_contains("tables", name)
        try:
            row = self._commits().where(cond).agg(F.max_by("build_id", F.struct("committed_at", "build_id")).alias("b")).first()
        except AnalysisException as missing:
            raise LookupError(f"nothing committed under {self.root}") from missing
        if row is None or row["b"] is None:
            raise LookupError(f"no committed build under {self.root} holds {wanted}")
        return row["b"]

    def parts(self, build_id: str) -> list[str]:
        """The builds whose files make up a committed one, oldest first."""
        row = self._commits().where(F.col("build_id") == build_id).first()
        return (row and row["parts"]) or [build_id]

    def read(self, table: str, build_id: str | None = None) -> DataFrame:
        """Read one table from ``build_id`` or from the newest build holding it."""
        return self.read_set([table], build_id)[table]

    def read_set(self, tables: Iterable[str], build_id: str | None = None) -> dict[str, DataFrame]:
        """Read several tables, all from ``build_id`` or from the newest build holding every one of them."""
        names = list(tables)
        parts = self.parts(build_id or self.latest_build(names))
        return {name: self.spark.read.parquet(*[self.build_path(part, name) for part in parts]) for name in names}
