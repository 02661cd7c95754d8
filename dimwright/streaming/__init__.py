"""Incremental fact ingestion and a running brand summary on Structured Streaming."""

from dimwright.streaming.ingest import (
    brand_summary_stream,
    read_brand_summary,
    stream_fact_rows,
    stream_staging,
)

__all__ = ["brand_summary_stream", "read_brand_summary", "stream_fact_rows", "stream_staging"]
