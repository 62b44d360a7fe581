"""Streaming hit counter and ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import ingest as I
from pulsegrid.streaming.common import JobPaths, read_batches, run_to_end, with_trigger, write_batch_partition
from pulsegrid.streaming.keyed_log import KeyedLog

COUNTS = "path string, hits long"


def _latest_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("path").agg(F.max_by("hits", "batch_id").alias("hits"), F.max("batch_id").alias("batch_id"))


def _counter_log(spark: SparkSession, out: str) -> KeyedLog:
    """The counts that each batch changed; merged runs keep the latest of each path."""
    return KeyedLog(spark, f"{out}/counts", ["path"], COUNTS + ", batch_id long", combine=_latest_counts)


def start_hit_counter(requests_stream: DataFrame, paths: JobPaths, trigger_seconds: int | None = None):
    """Running count per path in the state store; each batch's changed counts go to the counter log.

    Counts have no time window, so no request is ever late and the state holds
    one row per distinct path. The log merges its batches by itself, so that reading the
    counters costs about the same after any number of batches.
    """
    counts = I.hits_by_path(requests_stream)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _counter_log(df.sparkSession, paths.out).append(df.withColumn("batch_id", F.lit(bid).cast("long")), bid))
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def counter_table(spark: SparkSession, out: str) -> DataFrame:
    """Current counters: each path's count from the latest batch that changed it."""
    return _latest_counts(_counter_log(spark, out).read()).drop("batch_id")


def compact_counters(spark: SparkSession, out: str) -> str | None:
    """Keep every path's latest count in one run. Returns its folder, or None without counts."""
    return _counter_log(spark, out).compact()


def run_hit_counter(requests_stream: DataFrame, paths: JobPaths) -> DataFrame:
    """Drain the request stream through the counter; return the counter table."""
    run_to_end(lambda: start_hit_counter(requests_stream, paths))
    return counter_table(requests_stream.sparkSession, paths.out)


def handle_ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Count, route, shape, quarantine and publish one micro-batch of requests."""
    requests = batch.persist()
    try:
        write_batch_partition(I.hits_by_path(requests), f"{out}/hit_deltas", batch_id)
        routed = I.route_event_posts(requests)
        write_batch_partition(I.rejected_event_bodies(routed), f"{out}/rejected", batch_id)
        write_batch_partition(I.event_publish(I.normalize_events(routed)), f"{out}/published", batch_id)
    finally:
        requests.unpersist()


def start_ingest_job(requests_stream: DataFrame, paths: JobPaths, trigger_seconds: int | None = None):
    """Count, route, shape, quarantine and publish each micro-batch of requests."""
    writer = (requests_stream.writeStream
              .foreachBatch(lambda df, bid: handle_ingest_batch(df, bid, paths.out))
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def ingest_counters(spark: SparkSession, out: str) -> DataFrame:
    """Per-path counts summed over the ingest job's batches."""
    return read_batches(spark, f"{out}/hit_deltas", COUNTS).groupBy("path").agg(F.sum("hits").alias("hits"))


def published(spark: SparkSession, out: str) -> DataFrame:
    """Records the ingest job published."""
    return read_batches(spark, f"{out}/published", "request_id long, key string, value string").drop("batch_id")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Requests the ingest job quarantined."""
    return read_batches(spark, f"{out}/rejected", "request_id long, received_at timestamp, body string, reason string").drop("batch_id")


def run_ingest_job(requests_stream: DataFrame, paths: JobPaths) -> DataFrame:
    """Drain the request stream through the ingest job; return the published records."""
    run_to_end(lambda: start_ingest_job(requests_stream, paths))
    return published(requests_stream.sparkSession, paths.out)
