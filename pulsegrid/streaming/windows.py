"""Event-time window jobs: warning bursts and one-minute ticker averages.

Both use a watermark and append mode, so each window is emitted once, after it
closes. When a finite input has been drained, windows still open in the state
are closed from the input itself: the windows ending after the final watermark
were never evicted, so none of their rows was dropped, and their rows are
exactly the input rows that fall in them. They go to a folder of their own for
each run: once more input arrives, the stream itself emits these windows, and the
next run's folder holds what is open then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import time_step
from pulsegrid.operators import alerts as A
from pulsegrid.operators import windows as Wn
from pulsegrid.session import fresh_path
from pulsegrid.streaming.common import (JobPaths, final_watermark, read_batches, run_to_end, with_trigger,
                                        write_and_read, write_batch_partition)

BURSTS = "action string, row_minute timestamp, arrival_minute timestamp, action_warn_count long"
WARNING_DELAY = "5 minutes"
TICKER_DELAY = "5 seconds"
SUCCESS_MARKER = "_SUCCESS"
#: Rows of one CSV file, about.
FILE_ROWS = 1_000_000


# ---------------------------------------------------------------- warning bursts

def _burst_groups_stream(records_stream: DataFrame, delay: str) -> DataFrame:
    decoded = A.decode_event_records(records_stream, must_contain=A.WARNING_MARKERS)
    warnings = A.warning_events(decoded).withWatermark("row_time", delay)
    groups = warnings.groupBy("action", F.window("row_time", "1 minute").alias("w"),
                              time_step(F.col("arrival_time"), 60).alias("arrival_minute"))
    return groups.agg(F.count(F.lit(1)).alias("action_warn_count")).select(
        "action", F.col("w.start").alias("row_minute"), "arrival_minute", "action_warn_count")


def start_warning_burst_job(records_stream: DataFrame, paths: JobPaths, threshold: int = Wn.WARN_THRESHOLD,
                            delay: str = WARNING_DELAY, trigger_seconds: int | None = None):
    """Start the warning-burst monitor; each closed group reaching the threshold is emitted once."""
    bursts = _burst_groups_stream(records_stream, delay).where(F.col("action_warn_count") >= threshold)
    writer = (bursts.writeStream.outputMode("append")
              .foreachBatch(lambda df, bid: write_batch_partition(df, f"{paths.out}/bursts", bid))
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def open_window_cut(watermark, width_seconds: int = 60):
    """Start of the earliest window still open at ``watermark`` (windows ending after it)."""
    return time_step(watermark, width_seconds)


def run_warning_burst_job(records_stream: DataFrame, records: DataFrame, paths: JobPaths,
                          threshold: int = Wn.WARN_THRESHOLD) -> DataFrame:
    """Drain the stream, then close the windows the watermark had not reached yet.

    Only records in those windows are read again; the time filter reaches the
    Parquet scan, so the rest of the input is skipped.
    """
    spark = records_stream.sparkSession
    run_to_end(lambda: start_warning_burst_job(records_stream, paths, threshold))
    emitted = read_batches(spark, f"{paths.out}/bursts", BURSTS).drop("batch_id")
    mark = final_watermark(spark, paths.checkpoint)
    tail = records if mark is None else records.where(F.col("row_time") >= open_window_cut(mark))
    still_open = Wn.warning_bursts(
        A.warning_events(A.decode_event_records(tail, must_contain=A.WARNING_MARKERS)), threshold)
    if mark is not None:
        still_open = still_open.where(F.col("row_minute") >= open_window_cut(mark))
    return emitted.unionByName(write_and_read(still_open, fresh_path(paths.out, "open-bursts")))


# ---------------------------------------------------------------- ticker windows

def ticker_windows_stream(ticks_stream: DataFrame, delay: str = TICKER_DELAY) -> DataFrame:
    """One-minute average and count per ticker, with a watermark on event time."""
    decoded = Wn.ticker_stream_decode(ticks_stream).withWatermark("event_time", delay)
    return (decoded.groupBy("ticker", F.window("event_time", "1 minute").alias("w"))
            .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("ticks"))
            .select("ticker", "price", F.col("w.end").alias("event_time"), "ticks"))


def write_partitioned_csv(df: DataFrame, path: str, batch_id: int, partition_col: str = "ticker") -> None:
    """Write rows as header-less CSV in one folder per partition value and mark each folder
    that received rows with a success file once the rows are committed.

    Files of one batch sit in a ``batch_id`` sub-folder that a replay overwrites, so
    replays never duplicate rows. Rows are dealt to tasks in equal ranges of partition
    value and row hash: several tasks share a value with many rows, and a task writes
    only the few values of its range.
    """
    spark = df.sparkSession
    rows = df.withColumn("batch_id", F.lit(int(batch_id))).persist()
    try:
        files = rows.count() // FILE_ROWS + 1
        (rows.repartitionByRange(files, F.col(partition_col), F.xxhash64(*df.columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col, "batch_id").option("header", False).csv(path))
        touched = (r[0] for r in rows.select(partition_col).distinct().toLocalIterator())  # one task's values at a time
        jvm = spark._jvm
        fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        for value in touched:
            folder = f"{partition_col}={escape(value) if value is not None else '__HIVE_DEFAULT_PARTITION__'}"
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}/{SUCCESS_MARKER}"), True).close()
    finally:
        rows.unpersist()


def read_committed_csv(spark: SparkSession, path: str, schema: str, partition_col: str = "ticker") -> DataFrame:
    """Read back only the partition folders that carry a success marker."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = []
    if fs.exists(root):
        folders = [st.getPath().toString() for st in fs.listStatus(root)
                   if st.isDirectory() and st.getPath().getName().startswith(partition_col + "=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER))]
    if not folders:
        return spark.createDataFrame([], f"{schema}, {partition_col} string")
    data = spark.read.schema(f"{schema}, {partition_col} string, batch_id long").option("basePath", path).option("header", False).csv(folders)
    return data.select(partition_col, *[c for c in data.columns if c not in (partition_col, "batch_id")])


def start_ticker_job(ticks_stream: DataFrame, paths: JobPaths, trigger_seconds: int | None = 60,
                     delay: str = TICKER_DELAY):
    """Start the ticker job; each micro-batch commits its windows as per-ticker CSV."""
    windows = ticker_windows_stream(ticks_stream, delay)

    def commit(df: DataFrame, batch_id: int) -> None:
        write_partitioned_csv(df, f"{paths.out}/csv", batch_id)

    writer = (windows.writeStream.outputMode("append").foreachBatch(commit)
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


CSV_SCHEMA = "price double, event_time timestamp, ticks long"


def csv_output(spark: SparkSession, out: str) -> DataFrame:
    """Every committed window of the ticker job, read from its CSV folders."""
    return read_committed_csv(spark, f"{out}/csv", CSV_SCHEMA)


def run_ticker_job(ticks_stream: DataFrame, ticks: DataFrame, paths: JobPaths) -> DataFrame:
    """Drain the ticks, close the still-open windows, and return every emitted window.

    Only ticks of the still-open windows are read again (a pushed-down time filter).
    """
    spark = ticks_stream.sparkSession
    run_to_end(lambda: start_ticker_job(ticks_stream, paths, None))
    columns = ["ticker", "price", "event_time", "ticks"]
    closed = csv_output(spark, paths.out).select(*columns)
    mark = final_watermark(spark, paths.checkpoint)
    tail = ticks if mark is None else ticks.where(F.col("event_time") >= open_window_cut(mark))
    still_open = Wn.ticker_tumbling_avg(Wn.ticker_stream_decode(tail), with_count=True)
    if mark is not None:
        still_open = still_open.where(F.col("event_time") > mark)
    folder = fresh_path(paths.out, "open-windows")
    write_partitioned_csv(still_open, folder, 0)
    return closed.unionByName(read_committed_csv(spark, folder, CSV_SCHEMA).select(*columns))
