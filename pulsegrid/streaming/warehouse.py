"""Warehouse loads that take every archive file exactly once, from a stream of files or in batches.

All loads fill one event table, bucketed by eventId and partitioned by load. A load adds
its rows and rejects, then lists its files in the manifest. Only loads in the manifest are part of the
table, so a load that failed midway leaves nothing behind that counts, and its files are taken by the next one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import warehouse as W
from pulsegrid.schemas import EVENT_FIELDS, WAREHOUSE_COLUMNS
from pulsegrid.streaming.common import JobPaths, path_exists, run_to_end, with_trigger
from pulsegrid.streaming.keyed_log import KeyedLog

REJECTS_SCHEMA = "file_key string, line_id long, object_no int, reason string, null_columns string, load_id string"
MANIFEST_SCHEMA = "file_key string, load_no int, lines long, rows_loaded long, rejects long, load_id string"


def _manifest_log(spark: SparkSession, out: str) -> KeyedLog:
    return KeyedLog(spark, f"{out}/manifest", ["file_key"], MANIFEST_SCHEMA)


def manifest(spark: SparkSession, out: str) -> DataFrame:
    """The files loaded so far, with their counts."""
    return _manifest_log(spark, out).read()


def _open_table(spark: SparkSession, out: str, buckets: int = 8) -> str:
    """The event table's name in this session, which may not know the table or its latest partitions yet."""
    table = "events_" + hashlib.sha256(out.encode()).hexdigest()[:16]
    W.create_event_table(spark, table, f"{out}/events", buckets, "ext STRING, file_key STRING, load_id STRING")
    if path_exists(spark, f"{out}/events"):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def _of_loads(rows: DataFrame, out: str) -> DataFrame:
    return rows.join(manifest(rows.sparkSession, out).select("load_id").distinct(), "load_id", "left_semi")


def event_table(spark: SparkSession, out: str) -> DataFrame:
    """The warehouse event table."""
    return _of_loads(spark.table(_open_table(spark, out)), out).select(*WAREHOUSE_COLUMNS)


def rejects(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine: lines that do not split into objects, and objects without a required value."""
    if not path_exists(spark, f"{out}/rejects"):
        return spark.createDataFrame([], REJECTS_SCHEMA).drop("load_id")
    return _of_loads(spark.read.schema(REJECTS_SCHEMA).parquet(f"{out}/rejects"), out).drop("load_id")


def load_new_files(lines: DataFrame, out: str, buckets: int = 8) -> None:
    """Load the archive files that the manifest does not list; ``lines`` has ``file_key``, ``line_id`` and ``data``.

    ``buckets`` counts when the table is created: one bucket's rows of a load become one file.
    """
    spark, log = lines.sparkSession, _manifest_log(lines.sparkSession, out)
    offered = lines.groupBy("file_key").agg(F.count(F.lit(1)).alias("lines")).persist()
    files = offered.join(log.lookup(offered).select("file_key"), "file_key", "left_anti")
    # A line's file travels inside its id.
    new = lines.join(files.select("file_key"), "file_key", "left_semi").select(F.struct("file_key", "line_id").alias("line_id"), "data")
    rows = W.load_rows(new).persist()
    try:
        if files.isEmpty():
            return
        load_no = max((run.last for run in log.runs()), default=0) + 1
        load_id = f"load-{load_no}-{uuid.uuid4().hex}"
        loaded = rows.where("object_no is not null")
        table = _open_table(spark, out, buckets)
        W.insert_events(spark, table, loaded.dropna(subset=list(EVENT_FIELDS)).select("line_id.file_key", *WAREHOUSE_COLUMNS, F.lit(load_id).alias("load_id")))
        (W.load_rejects(W.unsplit(rows), loaded).select("line_id.*", "object_no", "reason", "null_columns")
         .write.parquet(f"{out}/rejects/load_id={load_id}"))

        def count(of: DataFrame, name: str) -> DataFrame:
            return of.groupBy("file_key").agg(F.count(F.lit(1)).alias(name))

        added = count(spark.table(table).where(F.col("load_id") == load_id), "rows_loaded")
        refused = count(spark.read.schema("file_key string").parquet(f"{out}/rejects/load_id={load_id}"), "rejects")
        taken = (files.join(added, "file_key", "left").join(refused, "file_key", "left").fillna(0, ["rows_loaded", "rejects"])
                 .select("file_key", F.lit(load_no).alias("load_no"), "lines", "rows_loaded", "rejects", F.lit(load_id).alias("load_id")))
        log.append(taken, load_no)
    finally:
        rows.unpersist()
        offered.unpersist()


def start_load_job(archive_stream: DataFrame, paths: JobPaths, trigger_seconds: int | None = None):
    """Start loading archive files as they arrive. A repeated micro-batch finds its files in the manifest."""
    writer = (archive_stream.writeStream.foreachBatch(lambda lines, _: load_new_files(lines, paths.out))
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def run_load_job(archive_stream: DataFrame, paths: JobPaths) -> DataFrame:
    """Load all files that are there and return the event table."""
    run_to_end(lambda: start_load_job(archive_stream, paths))
    return event_table(archive_stream.sparkSession, paths.out)
