"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass
class JobPaths:
    """Output and checkpoint folders of one streaming job."""

    out: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "JobPaths":
        return cls(out=f"{base}/out", checkpoint=f"{base}/checkpoint")


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


# Folders that this process wrote, as full paths. Nothing else is ever removed.
_written: set[str] = set()


def _full_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jpath)


def write_new(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a table to a new folder, which :func:`remove_written` may remove later."""
    df.write.partitionBy(*partition_by).parquet(path)
    _written.add(_full_path(df.sparkSession, path)[1].toString())


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Remove superseded folders that this process wrote itself. Those of earlier runs are left to the storage's own rules."""
    for path in paths:
        fs, full = _full_path(spark, path)
        if full.toString() in _written:
            fs.delete(full, True)
            _written.discard(full.toString())


def list_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """The folders in ``folder`` whose names begin with ``prefix``."""
    fs, root = _full_path(spark, folder)
    found = [st.getPath() for st in fs.listStatus(root)] if fs.exists(root) else []
    return [path.toString() for path in found if path.getName().startswith(prefix)]


def list_committed(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Those of :func:`list_folders` that were written to the end."""
    return [path for path in list_folders(spark, folder, prefix) if path_exists(spark, f"{path}/_SUCCESS")]


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replay overwrites it."""
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").format(fmt).save(path))
    _written.add(_full_path(df.sparkSession, f"{path}/batch_id={int(batch_id)}")[1].toString())


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all written batches (optionally only those before a batch id).

    The schema is given, so a table whose batches were all empty reads as no rows.
    """
    schema += ", batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col("batch_id") < before) if before is not None else df


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back; without rows it reads as no rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_trigger(writer: DataStreamWriter, trigger_seconds: int | None) -> DataStreamWriter:
    """A processing-time trigger for a continuous run, or run everything available and stop."""
    if trigger_seconds:
        return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.trigger(availableNow=True)


def run_to_end(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with an available-now trigger and wait until the input is drained."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def final_watermark(spark: SparkSession, checkpoint: str):
    """The last event-time watermark that a query's checkpoint records, as a column, or None.

    The checkpoint also answers for a run that found no new data.
    """
    if not path_exists(spark, f"{checkpoint}/offsets"):
        return None
    marks = spark.read.text(f"{checkpoint}/offsets").select(F.get_json_object("value", "$.batchWatermarkMs").cast("long").alias("ms"))
    latest = marks.where("ms > 0").agg(F.max("ms").alias("ms")).first()
    return None if latest.ms is None else F.timestamp_millis(F.lit(latest.ms))


def latest_snapshot(spark: SparkSession, folder: str) -> tuple[str, int] | None:
    """The committed snapshot ``upto=<batch>_<attempt>`` with the highest batch id, if any."""
    found = [(path, int(path.rsplit("upto=", 1)[1].split("_")[0])) for path in list_committed(spark, folder, "upto=")]
    return max(found, key=lambda f: f[1], default=None)


def write_snapshot(df: DataFrame, folder: str, upto: int) -> str | None:
    """Write a snapshot covering batches up to ``upto``; a complete one that reaches as far is kept.

    Every attempt has its own folder, and readers pass over those that did not end well.
    """
    latest = latest_snapshot(df.sparkSession, folder)
    if latest and latest[1] >= upto:
        return None
    path = f"{folder}/upto={int(upto)}_{uuid.uuid4().hex[:12]}"
    write_new(df, path)
    return path
