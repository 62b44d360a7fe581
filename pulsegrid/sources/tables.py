"""Parquet table readers, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_PARTITIONS = "pulsegrid.scanPartitions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    If the session sets ``pulsegrid.scanPartitions``, rows are dealt out to that many
    partitions. This helps with small tables stored in one row group, whose per-row
    parsing would run in one task. Unset, which is the default, tables are read as they are.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a file stream with a fixed schema.

    The path may be a folder of Parquet files or one file; a single file is
    addressed through a glob, because the file source wants a folder root.
    New files dropped into a folder are picked up by later micro-batches.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        path = path + "*"
    return reader.parquet(path)
