"""Keep fact rows and a brand summary current as staging files arrive.

Both queries read the staging folder as a file stream with the declared
schema, keep only complete rows, and drop rows already seen in any earlier
batch.  The de-duplication state (every distinct complete row so far) lives
in the state store under the query's checkpoint, which makes restarts
resume without losing or repeating rows; for large feeds configure the
RocksDB state store provider on the session.  There is no event time in the
feed, so no watermark can bound that state.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from dimwright.functions.columns import all_present
from dimwright.sources.tables import ATTRIBUTE_COLUMNS, STAGING_SCHEMA


def stream_staging(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Staging rows as a stream of the Parquet files that ``source``, a path or glob, matches or holds."""
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _new_fact_rows(stream: DataFrame) -> DataFrame:
    return (
        stream.where(all_present(ATTRIBUTE_COLUMNS))
        .dropDuplicates()
        .withColumnsRenamed({"model": "model_name", "five_g_or_not": "is_5G"})
    )


def stream_fact_rows(stream: DataFrame, sink_path: str, checkpoint_path: str, once: bool = True) -> StreamingQuery:
    """Append each new distinct complete staging row to a Parquet table at ``sink_path``.

    The file sink commits each batch through its metadata log, so a reader
    of ``sink_path`` sees only whole batches and a restarted query neither
    loses nor repeats rows.  ``once`` processes what is available and stops.
    """
    writer = (
        _new_fact_rows(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(sink_path)


def brand_summary_stream(stream: DataFrame, sink_path: str, checkpoint_path: str, once: bool = True) -> StreamingQuery:
    """Maintain fact rows and mean price per brand as a table of snapshots.

    Each micro-batch writes the whole (small, one row per brand) summary to
    its own folder ``batch=<id>/attempt=<uuid>``; :func:`read_brand_summary`
    returns the newest batch.  A batch replayed after a restart writes a new
    attempt with the same content, so no snapshot is ever overwritten.
    """
    totals = _new_fact_rows(stream).groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("Total_Models"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("prices"),
    )

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{sink_path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact_rows(spark: SparkSession, sink_path: str) -> DataFrame:
    """The table kept by :func:`stream_fact_rows`, empty as long as no row has come."""
    names = {"model": "model_name", "five_g_or_not": "is_5G"}
    schema = StructType([StructField(names.get(f.name, f.name), f.dataType) for f in STAGING_SCHEMA])
    return spark.read.schema(schema).parquet(sink_path)


def read_brand_summary(spark: SparkSession, sink_path: str) -> DataFrame:
    """The newest snapshot written by :func:`brand_summary_stream`; fails when there is none."""
    snaps = spark.read.parquet(sink_path)
    latest = snaps.agg(F.max("batch")).scalar()
    newest = snaps.where(F.col("batch") == latest)
    attempt = newest.agg(F.min("attempt")).scalar()
    return newest.where(F.col("attempt") == attempt).select(
        "brand_name",
        F.col("Total_Models").cast("long").alias("Total_Models"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("prices")).alias("Average_Price"),
    )


def stream_folder(root: str, name: str, source: str) -> str:
    """The folder of one stream's sink and checkpoint: the same for the same source, so that a new run resumes."""
    return f"{root.rstrip('/')}/streams/{name}-{hashlib.sha256(source.encode()).hexdigest()[:24]}"
