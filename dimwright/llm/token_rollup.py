"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is turned into entries that add up: a new document counts
+1 and its tokens, a deleted one -1 and minus its tokens, a revised one both.
Each batch also stores the sums of its entries, and totals are the sum of those
of all committed batches, so no total is ever rewritten and none needs the
entries of single documents.  A batch counts from the moment its commit record is there,
and only once, however often it is applied.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimwright.llm.tokens import encoder
from dimwright.llm.words import text_slices
from dimwright.session import materialize

GROUP = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch_id string, folder string"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (``version``) and tokens of every document's whole text; a null text has none."""

    def run(batches):
        for batch in text_slices(batches):
            _, bounds = encoder(tokenizer).encode(batch.column("text"))
            columns = [*batch.columns[:3], pa.array([version] * batch.num_rows), pa.array(np.diff(bounds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *GROUP, "tokens"])

    chosen = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")]
    )
    return chosen.mapInArrow(run, "doc_id long, source string, lang string, tokenizer string, tokens long")


class TokenRollup:
    """Totals kept in a folder that all tasks can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> dict[str, str]:
        """The folder that counts for each committed batch: of several, the first by name."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.batch_id: r.folder for r in rows.groupBy("batch_id").agg(F.min("folder").alias("folder")).collect()}

    def _committed(self, kind: str, schema: str) -> DataFrame:
        folders = sorted(self._commits().values())
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{kind}/{f}" for f in folders])

    def apply(self, batch_id: str, counted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Commit one batch; returns whether it was new.

        ``counted`` (doc_id, source, lang, tokenizer, tokens) holds new and
        revised documents, ``deleted`` (doc_id) those that are gone; a
        document in both is deleted first and then counted.  A revision
        replaces what the same tokenizer counted, so several tokenizers stand
        side by side; a deletion takes the document out of all.  Deleting an
        unknown document changes nothing.  Rows that repeat a doc_id within
        ``counted`` all count until the document is revised, rows without
        one cannot be revised.
        """
        if batch_id in self._commits():
            return False
        if counted is not None:  # read twice below, and costly to count
            counted = materialize(counted.select("doc_id", *GROUP, "tokens"), "counted-documents")
        entries, earlier = [], self._committed("entries", ENTRIES)
        gone = None if deleted is None else deleted.select(F.col("doc_id").cast("long").alias("doc_id"))
        if counted is not None:
            revised = counted.select(F.col("doc_id").cast("long").alias("doc_id"), "tokenizer")
            replaced = earlier if gone is None else earlier.join(gone, "doc_id", "left_anti")
            entries.append(self._cancelled(replaced.join(revised, ["doc_id", "tokenizer"], "left_semi")))
        if gone is not None:
            entries.append(self._cancelled(earlier.join(gone, "doc_id", "left_semi")))
        if counted is not None:
            one = F.lit(1).cast("long").alias("documents")
            entries.append(counted.select("doc_id", *GROUP, one, F.col("tokens").cast("long").alias("tokens")))
        folder = uuid4().hex
        all_entries = reduce(DataFrame.union, entries) if entries else self.spark.createDataFrame([], ENTRIES)
        all_entries.write.parquet(f"{self.folder}/entries/{folder}")
        written = self.spark.read.schema(ENTRIES).parquet(f"{self.folder}/entries/{folder}")
        self._summed(written, GROUP).coalesce(1).write.parquet(f"{self.folder}/sums/{folder}")
        commit = self.spark.createDataFrame([(batch_id, folder)], COMMITS).coalesce(1)
        commit.write.mode("append").parquet(f"{self.folder}/commits")
        return True

    @staticmethod
    def _summed(entries: DataFrame, by: list[str]) -> DataFrame:
        summed = entries.groupBy(*by).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents != 0 or tokens != 0")

    def _cancelled(self, entries: DataFrame) -> DataFrame:
        """Entries that take back what these add up to for each document."""
        minus = [(-F.col(c)).alias(c) for c in ("documents", "tokens")]
        return self._summed(entries, ["doc_id", *GROUP]).select("doc_id", *GROUP, *minus)

    def totals(self) -> DataFrame:
        """documents and tokens for each source, lang and tokenizer that has any."""
        return self._summed(self._committed("sums", SUMS), GROUP)
