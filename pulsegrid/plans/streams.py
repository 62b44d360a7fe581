"""Stream jobs run over a folder of input tables until the input is drained.

Each function reads its table as a file stream with a fixed schema, runs the
job with an available-now trigger into a fresh folder under the shared folder,
and returns the job's result table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators.alerts import decode_event_records
from pulsegrid.operators.reports import daily_behavior
from pulsegrid.operators.windows import ticker_stream_decode as decode_ticks
from pulsegrid.plans import fraud
from pulsegrid.schemas import CLAIMS, EVENT_RECORDS, HTTP_REQUESTS, TICKS
from pulsegrid.session import run_dir
from pulsegrid.sources.tables import read_table, read_table_stream
from pulsegrid.streaming import alerts, archive, ingest, scoring, warehouse, windows
from pulsegrid.streaming.common import JobPaths, latest_snapshot, write_snapshot


def alert_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the continuous alert job over the event stream; returns the final store."""
    records = read_table_stream(spark, base_dir, "event_records", EVENT_RECORDS)
    reviews = read_table(spark, base_dir, "alert_reviews")
    return alerts.run_alert_job(records, reviews, JobPaths.under(run_dir(spark, "alert-job")))


def event_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives every payload as gzip text by arrival date and hour; returns it read back."""
    records = read_table_stream(spark, base_dir, "event_records", EVENT_RECORDS)
    return archive.run_archive_job(records, JobPaths.under(run_dir(spark, "archive-job")))


def archive_to_warehouse_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives both event streams, then loads the archive as a stream of files; returns the event table."""
    records = read_table_stream(spark, base_dir, "event_records", EVENT_RECORDS)
    partners = read_table_stream(spark, base_dir, "partner_records", EVENT_RECORDS)
    archived = JobPaths.under(run_dir(spark, "archive-job"))
    archive.run_archive_job(records.unionByName(partners), archived)
    return warehouse.run_load_job(archive.read_archive_stream(spark, archived.out), JobPaths.under(run_dir(spark, "warehouse-stream")))


def daily_behavior_report_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Daily counts per action from the loaded event table, written as a report that replaces the last one in ``out``."""
    out = out or run_dir(spark, "daily-report")
    latest = latest_snapshot(spark, out)
    path = write_snapshot(daily_behavior(archive_to_warehouse_stream(spark, base_dir)), out, latest[1] + 1 if latest else 1)
    return spark.read.parquet(path)


def hit_counter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming per-path request counter; returns the counter table."""
    requests = read_table_stream(spark, base_dir, "http_requests", HTTP_REQUESTS)
    return ingest.run_hit_counter(requests, JobPaths.under(run_dir(spark, "hit-counter")))


def event_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming ingest (count, route, shape, quarantine, publish); returns the published records."""
    requests = read_table_stream(spark, base_dir, "http_requests", HTTP_REQUESTS)
    return ingest.run_ingest_job(requests, JobPaths.under(run_dir(spark, "ingest-job")))


def warning_burst_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming warning-burst monitor; returns every emitted burst."""
    records = read_table_stream(spark, base_dir, "event_records", EVENT_RECORDS)
    return windows.run_warning_burst_job(records, read_table(spark, base_dir, "event_records"),
                                         JobPaths.under(run_dir(spark, "warning-bursts")))


def ticker_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming one-minute ticker averages written as per-ticker CSV; returns them read back."""
    ticks = read_table_stream(spark, base_dir, "ticks", TICKS)
    return windows.run_ticker_job(ticks, read_table(spark, base_dir, "ticks"),
                                  JobPaths.under(run_dir(spark, "ticker-job")))


def score_claims_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores claims arriving as a stream with the saved model; returns the score table."""
    tm = fraud.trained_model(spark, base_dir)
    claims = read_table_stream(spark, base_dir, "claims", CLAIMS)
    policyholders = read_table(spark, base_dir, "policyholders")
    return scoring.run_scoring_job(claims, policyholders, tm.model, JobPaths.under(run_dir(spark, "scoring")))


def _drain_to_parquet(stream: DataFrame, name: str) -> DataFrame:
    spark = stream.sparkSession
    paths = JobPaths.under(run_dir(spark, name))
    query = (stream.writeStream.format("parquet").option("path", paths.out)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(paths.out)


def event_stream_decode(spark: SparkSession, base_dir: str, start_time=None) -> DataFrame:
    """Decode the event stream (fixed schema, optional start time) into a table."""
    records = read_table_stream(spark, base_dir, "event_records", EVENT_RECORDS)
    return _drain_to_parquet(decode_event_records(records, start_time), "decoded-events")


def ticker_stream_decode(spark: SparkSession, base_dir: str, start_time=None) -> DataFrame:
    """Decode the tick stream (fixed schema, optional start time) into a table."""
    ticks = read_table_stream(spark, base_dir, "ticks", TICKS)
    return _drain_to_parquet(decode_ticks(ticks, start_time), "decoded-ticks")
