"""How text filters overlap: what each one removes, in every order, kept up to date as files arrive.

A stream reads the files of a corpus in micro-batches.  Each document gets a
mask of the filters that it fails.  Four filters look at the text alone; the
fifth removes a text that a smaller doc_id has too, which may arrive later.  So
the stream's state holds the smallest doc_id of each text so far, and when a
smaller one comes, the count of the earlier document under its old mask is
taken back and made again under the new one.  Counts of masks by part of the
corpus are all that the report on the filters needs.
"""

from __future__ import annotations

import collections
import itertools
import uuid
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimwright.llm.words import byte_mask, split_words, sum_between, text_bytes, text_slices
from dimwright.session import materialize, scratch_path

#: Short texts, few distinct words, many capitals, odd characters, copies; filter i fails by bit i of the mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT = 50  # percent of the words
MAX_CAPITALS = 3  # percent of the characters
CAPITALS = byte_mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
ODD = byte_mask("#$%&*|")
#: Stands for a missing doc_id, which is smaller than none.
NO_ID = 2**63 - 1

#: Keeps most of the state on disk, without reserving space there that small stores never fill.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Texts that share one entry of the state, as reading an entry costs more than a text in it.
TEXTS_PER_ENTRY = 100

CHANGES = "part string, mask int, good boolean, toxic boolean, n long"
SEEN = "text_key binary, part string, mask int, good boolean, toxic boolean, first_id long, n_first long, n long"
STATE = "texts array<binary>, first_ids array<long>, parts array<string>, labels array<int>, counts array<long>"


def text_masks(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """For each text, the filters A to D that it fails, and a 128-bit key of the text."""
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    n = np.diff(words.rows)
    size = max(1, len(words.distinct))
    distinct = np.bincount(np.unique(words.row_of_word() * size + words.codes) // size, minlength=len(n))
    characters = sum_between(data & 0xC0 != 0x80, bounds)
    fails = [
        n < MIN_WORDS,
        100 * distinct < MIN_DISTINCT * n,
        100 * sum_between(CAPITALS[data], bounds) > MAX_CAPITALS * characters,
        sum_between(ODD[data], bounds) > 0,
    ]
    view = memoryview(np.ascontiguousarray(data))
    keys = [xxhash.xxh3_128_digest(view[a:b]) for a, b in itertools.pairwise(bounds.tolist())]
    return reduce(or_, [f.astype(np.int32) << i for i, f in enumerate(fails)]), keys


def _judged(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in text_slices(batches):
            masks, keys = text_masks(batch.column("text"))
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(keys, pa.binary()), pa.array(masks)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "text_key", "mask"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part, F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, part string, text_key binary, mask int")


def _combined(rows: DataFrame) -> DataFrame:
    """Copies within a batch of rows as one row: only the smallest doc_id can turn out to be the first."""
    keys = ["text_key", "part", "mask", "good", "toxic"]

    def run(frames):
        for frame in frames:
            frame = frame.groupby([*keys, "first_id"], as_index=False, sort=False).agg(n_first=("first_id", "size"))
            frame["n"] = frame.groupby(keys, sort=False)["n_first"].transform("sum")
            yield frame.sort_values("first_id").drop_duplicates(keys)[[*keys, "first_id", "n_first", "n"]]

    return rows.mapInPandas(run, SEEN)


def count_copies(key, frames, state):
    """Count new documents, and anew those counted before if a copy of them came first.

    The state has, for each text, the documents with its smallest doc_id:
    one, unless rows repeat.
    """
    first: dict[bytes, int] = {}
    kept: dict[bytes, dict[tuple[str, int], int]] = {}
    changes: collections.Counter[tuple[str, int, int]] = collections.Counter()
    if state.exists:
        for text, first_id, part, labels, n in zip(*state.get, strict=True):
            first[text] = first_id
            kept.setdefault(text, {})[part, labels] = n
    for frame in frames:
        columns = [frame[c].tolist() for c in ("text_key", "part", "mask", "good", "toxic", "first_id", "n_first", "n")]
        for text, part, mask, good, toxic, first_id, n_first, n in zip(*columns, strict=True):
            group, own = (part, good + 2 * toxic), 0
            if first_id < first.get(text, NO_ID + 1):
                for earlier, count in kept.get(text, {}).items():
                    changes[*earlier, mask] -= count
                    changes[*earlier, mask | COPY] += count
                first[text], kept[text] = first_id, {}
            if first_id == first[text]:
                own = n_first
                kept[text][group] = kept[text].get(group, 0) + own
                changes[*group, mask] += own
            changes[*group, mask | COPY] += n - own
    entries = [(text, first[text], *group, n) for text, groups in kept.items() for group, n in groups.items()]
    state.update(tuple(list(column) for column in zip(*entries, strict=True)))
    rows = [(part, mask, bool(labels & 1), bool(labels & 2), n) for (part, labels, mask), n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "mask", "good", "toxic", "n"])


def count_masks(
    spark: SparkSession, source: str, labels: DataFrame, folder: str, entries: int, files_per_batch: int = 1000
) -> DataFrame:
    """Read the new files of ``source``, a folder or pattern (doc_id, text, lang), and return how many documents fail which filters.

    ``labels`` (doc_id, quality, toxic) may cover some documents; of several
    rows for one, any 1 counts.  Returns part (lang), mask, good, toxic and n.
    State and counts stay in ``folder``: a later call reads only files that
    came since, and a batch that is repeated after a failure counts once.
    ``entries`` is the number of entries of the state that all texts share,
    and stays the same for a folder.  A
    null text is an empty one, a null lang an empty part, and a document
    without doc_id comes after all others; rows that repeat both doc_id and
    text are not copies of each other.
    """
    for key, value in STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    flags = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*flags)
    known = materialize(known, "document-labels")
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    rows = _judged(stream).join(known, "doc_id", "left")
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    rows = rows.select("text_key", "part", "mask", flag("good"), flag("toxic"), F.coalesce("doc_id", F.lit(NO_ID)).alias("first_id"))
    entry = F.pmod(F.xxhash64("text_key"), F.lit(entries))
    changes = _combined(rows).withColumn("entry", entry).groupBy("entry").applyInPandasWithState(count_copies, CHANGES, STATE, "update", "NoTimeout")

    def add_up(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
        counts.coalesce(1).write.parquet(f"{folder}/counts/batch={batch_id}/attempt={uuid.uuid4().hex}")

    writer = changes.writeStream.outputMode("update").foreachBatch(add_up)
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    counts = spark.read.schema(f"{CHANGES}, batch long, attempt string").parquet(f"{folder}/counts")
    once = counts.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = counts.join(once, ["batch", "attempt"]).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    return totals.where("n != 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part of the corpus.

    ``counts`` comes from :func:`count_masks`.  Returns part, filter_order,
    step and numbers of documents: kept after the step, removed by it,
    redundant (failing its filter, but removed before), unique_fails (failing
    no other filter), good_lost and toxic_lost (labelled so and removed by
    it) and shapley, what its filter removes over all orders together.
    """
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]

    def run(table: pa.Table) -> pa.Table:
        masks, n, good, toxic = [table.column(c).to_numpy() for c in ("mask", "n", "good", "toxic")]
        rows, removed_in_all = [], dict.fromkeys(FILTERS, 0)
        for order in orders:
            before = 0
            for step, name in enumerate(order, 1):
                bit = 1 << FILTERS.index(name)
                fails, gone = masks & bit != 0, masks & before != 0
                removed = fails & ~gone
                before |= bit
                removed_in_all[name] += int(n[removed].sum())
                parts = [masks & before == 0, removed, fails & gone, masks == bit, removed & good, removed & toxic]
                rows.append((order, step, *[int(n[rows_].sum()) for rows_ in parts]))
        names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
        columns = {name: list(values) for name, values in zip(names, zip(*rows, strict=True), strict=True)}
        columns["shapley"] = [removed_in_all[order[step - 1]] for order, step, *_ in rows]
        out = {"part": [table.column("part")[0].as_py()] * len(rows)} | columns
        return pa.table(out, schema=schema)

    counted = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    types = [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(c, pa.int64()) for c in counted]]
    schema = pa.schema(types)
    result = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counted)
    return counts.groupBy("part").applyInArrow(run, result)


def audit_filters(spark: SparkSession, source: str, labels: DataFrame) -> DataFrame:
    """The report of :func:`filter_orders` on all files of ``source``, read afresh."""
    entries = spark.read.parquet(source).count() // TEXTS_PER_ENTRY + 1
    return filter_orders(count_masks(spark, source, labels, scratch_path(spark, "filter-audit"), entries))
