"""Streaming jobs over the export feed, run until everything present is consumed.

Each run streams `record_xml`, one file or a folder of them, and returns the merged state it
wrote.  Given a `run_dir`, it goes on where the last run there stopped; without one it starts
afresh in a folder of its own, so it never resumes another data set's progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditgraph.session import job_output_dir
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES, read_catalogue
from creditgraph.streaming.exports import is_folder, read_export_stream, run_stream
from creditgraph.streaming.jobs import CatalogueUpsert, DailyExportCounts, EdgeState, LandExports
from creditgraph.sources.xml import LANDED_COLUMNS

EXPORT_GLOB = "record_xml.parquet"


def _run_folder(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or f"{job_output_dir(spark, job)}/run-{uuid.uuid4().hex}"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{data_dir.rstrip('/')}/{EXPORT_GLOB}"
    if is_folder(spark, table):
        return read_export_stream(spark, table)
    return read_export_stream(spark, data_dir, file_glob=EXPORT_GLOB)  # a stream can't start at a file's own path


def stream_land_exports(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the export stream into the records table, rejects into quarantine, exactly once."""
    out = _run_folder(spark, "stream_land_exports", run_dir)
    job = LandExports(spark, out)
    run_stream(_stream(spark, data_dir), job.handle, f"{out}/_checkpoint")
    return job.result().select(*LANDED_COLUMNS)


def streaming_catalogue_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply the export stream to the catalogue as per-batch upserts; return the final catalogue."""
    out = _run_folder(spark, "streaming_catalogue_upsert", run_dir)
    job = CatalogueUpsert(spark, read_catalogue(spark, data_dir), out)
    run_stream(_stream(spark, data_dir), job.handle, f"{out}/_checkpoint")
    return job.result().select(*CATALOGUE_COLUMN_NAMES)


def _edge_state(spark: SparkSession, data_dir: str, job_name: str, run_dir: str | None) -> EdgeState:
    out = _run_folder(spark, job_name, run_dir)
    job = EdgeState(spark, out)
    job.run(_stream(spark, data_dir), f"{out}/_checkpoint")
    return job


def streaming_edge_weights(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merged co-credit edges maintained over the export stream."""
    return _edge_state(spark, data_dir, "streaming_edge_weights", run_dir).edges().select(
        "source", "target", "weight", "start", "end"
    )


def streaming_first_seen_edges(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """When each collaboration edge first became visible in the export stream."""
    return _edge_state(spark, data_dir, "streaming_first_seen_edges", run_dir).edges().select(
        "source", "target", "first_seen"
    )


def streaming_export_counts_by_day(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Chunks, rejects and distinct landed records per day of arrival."""
    out = _run_folder(spark, "streaming_export_counts_by_day", run_dir)
    job = DailyExportCounts(spark, out)
    job.start(_stream(spark, data_dir), f"{out}/_checkpoint")
    return job.result().select("day", "chunks", "rejects", "records")
