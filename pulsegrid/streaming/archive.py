"""Raw archive: every payload, unparsed, as gzip text partitioned by arrival date and hour."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.time import utc_date, utc_hour
from pulsegrid.streaming.common import JobPaths, run_to_end, with_trigger

FLUSH_SECONDS = 60
# Stands for the archive's 64 MB buffer bound.
MAX_RECORDS_PER_FILE = 100_000


# A line break inside a payload is written as two characters that start with the escape character.
_ESCAPE, _BREAK = "\x1b", "\x1bn"


def one_line(payload: Column) -> Column:
    """The payload on one line; all but payloads with line feeds or escape characters stay as they are."""
    return F.replace(F.replace(payload, F.lit(_ESCAPE), F.lit(_ESCAPE * 2)), F.lit("\n"), F.lit(_BREAK))


def as_written(line: Column) -> Column:
    """The payload that :func:`one_line` was given."""
    pieces = F.transform(F.split(line, _ESCAPE * 2), lambda p: F.replace(p, F.lit(_BREAK), F.lit("\n")))
    return F.when(line.contains(_ESCAPE), F.array_join(pieces, _ESCAPE)).otherwise(line)


def start_archive_job(records_stream: DataFrame, paths: JobPaths, trigger_seconds: int | None = FLUSH_SECONDS,
                      max_records_per_file: int = MAX_RECORDS_PER_FILE):
    """Start the archive writer; the file sink's log makes each batch land exactly once."""
    lines = records_stream.select(utc_date(F.col("arrival_time")).alias("arrival_date"),
                                  utc_hour(F.col("arrival_time")).alias("arrival_hour"),
                                  one_line(F.col("payload")).alias("value"))
    writer = (lines.writeStream.format("text").option("compression", "gzip")
              .option("maxRecordsPerFile", max_records_per_file)
              .partitionBy("arrival_date", "arrival_hour")
              .option("path", paths.out).option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back: one row per line with its date and hour folders."""
    lines = spark.read.option("lineSep", "\n").text(path)
    if "arrival_date" not in lines.columns:  # nothing was archived yet
        return spark.createDataFrame([], "arrival_date date, arrival_hour int, payload string")
    return lines.select(F.col("arrival_date").cast("date"), F.col("arrival_hour").cast("int"), as_written(F.col("value")).alias("payload"))


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's 1-based place in its file. One task reads a gzip file's lines, in order."""
    path, place = None, 0
    for batch in batches:
        runs, begin, places = pc.run_end_encode(batch.column("file_path")), 0, []
        for run, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            place = place if run == path else 0
            places.append(np.arange(place + 1, place + 1 + end - begin, dtype=np.int32))
            path, place, begin = run, place + end - begin, end
        yield batch.append_column("line_no", pa.array(np.concatenate(places))) if places else batch.slice(0, 0)


def number_lines(texts: DataFrame) -> DataFrame:
    """Lines of gzip text files, read as a batch or as a stream, with their place."""
    extra = [c for c in texts.columns if c != "value"]
    rows = texts.select(F.col("_metadata.file_path").alias("file_path"), *extra, F.col("value").cast("binary").alias("data"))
    schema = T.StructType([*rows.schema.fields, T.StructField("line_no", T.IntegerType())])
    return rows.mapInArrow(_number_lines, schema).select(F.xxhash64("file_path", "line_no").alias("line_id"), "file_path", *extra, "line_no", "data")


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of gzip archive files as raw bytes: ``line_id`` (from path and place, so the
    same in every run), ``file_path``, 1-based ``line_no``, ``data``, plus any partition columns of the folder layout.
    """
    return number_lines(spark.read.option("lineSep", "\n").text(path))


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payloads of new archive files as they arrive: ``file_key``, ``line_id`` and ``data``."""
    reader = spark.readStream.option("lineSep", "\n").schema("value string, arrival_date date, arrival_hour int")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = number_lines(reader.text(path))
    return lines.select(F.col("file_path").alias("file_key"), "line_id", as_written(F.col("data").cast("string")).cast("binary").alias("data"))


def run_archive_job(records_stream: DataFrame, paths: JobPaths, max_records_per_file: int = MAX_RECORDS_PER_FILE):
    """Drain the record stream into the archive; return the archive read back."""
    run_to_end(lambda: start_archive_job(records_stream, paths, None, max_records_per_file))
    return read_archive(records_stream.sparkSession, paths.out)
