"""Streams over a folder of staging files: batches, repeats across batches, restarts."""

from __future__ import annotations

from dimwright import jobs
from dimwright.plans import catalogue
from dimwright.plans.star import fact_rows
from dimwright.sources.tables import read_staging
from dimwright.streaming import ingest
from tests.helpers import assert_same


def split_feed(spark, sf001, folder, parts=4):
    """Write the staging table as several files, each repeating part of the last."""
    st = read_staging(spark, sf001)
    pieces = st.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        out = piece if i == 0 else piece.unionByName(pieces[i - 1].limit(50))
        out.coalesce(1).write.parquet(f"{folder}/part{i}")
    return st


def test_fact_stream_resumes_with_new_files_only(spark, sf001, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/facts", f"{scratch}/ckpt"
    st = read_staging(spark, sf001)
    first, second = st.randomSplit([1.0, 1.0], seed=3)
    first.coalesce(2).write.parquet(src)
    ingest.stream_fact_rows(ingest.stream_staging(spark, src), sink, ckpt).awaitTermination()
    assert_same(ingest.read_fact_rows(spark, sink), fact_rows(first).toPandas())
    second.unionByName(first.limit(50)).coalesce(2).write.mode("append").parquet(src)
    ingest.stream_fact_rows(ingest.stream_staging(spark, src), sink, ckpt).awaitTermination()
    assert_same(ingest.read_fact_rows(spark, sink), fact_rows(st).toPandas())


def test_stream_jobs_read_a_table_in_part_files_and_resume(spark, sf001, scratch):
    st = read_staging(spark, sf001)
    st.limit(3000).repartition(3).write.parquet(f"{scratch}/smartphones.parquet")
    facts = jobs.fact_stream_ingest(spark, scratch)
    assert facts.count() == fact_rows(read_staging(spark, scratch)).count() > 0
    assert jobs.brand_summary_stream(spark, scratch).count() > 0
    st.orderBy("model").limit(3000).write.mode("append").parquet(f"{scratch}/smartphones.parquet")
    now = read_staging(spark, scratch)
    assert_same(jobs.fact_stream_ingest(spark, scratch), fact_rows(now).toPandas())
    assert_same(jobs.brand_summary_stream(spark, scratch), catalogue.brand_summary(fact_rows(now)).toPandas())


def test_brand_summary_stream_matches_batch(spark, sf001, scratch):
    src = f"{scratch}/src"
    st = split_feed(spark, sf001, src)
    sink, ckpt = f"{scratch}/summary", f"{scratch}/ckpt"
    ingest.brand_summary_stream(ingest.stream_staging(spark, src + "/*", max_files_per_trigger=1), sink, ckpt).awaitTermination()
    ingest.brand_summary_stream(ingest.stream_staging(spark, src + "/*"), sink, ckpt).awaitTermination()
    batches = spark.read.parquet(sink).select("batch").distinct().count()
    assert batches >= 4
    assert_same(ingest.read_brand_summary(spark, sink), catalogue.brand_summary(fact_rows(st)).toPandas())
