"""Archive-to-warehouse load with cleansing, quarantine and reports.

The load follows the warehouse's COPY options: invalid bytes become ``?``,
back-to-back JSON objects on one line are split, keys match column names
without regard to case, trailing blanks are trimmed and values are cut to the
column widths in UTF-8 bytes. The event table is a Parquet table bucketed by
eventId and sorted by createdAt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import json as J
from pulsegrid.functions.text import repair_utf8, trim_trailing_blanks, truncate_utf8
from pulsegrid.schemas import EVENT_FIELDS, WAREHOUSE_COLUMNS, WAREHOUSE_WIDTHS

LOADED_COLUMNS = ("line_id", "object_no") + WAREHOUSE_COLUMNS


class NullRequiredError(ValueError):
    """A load held rows with NULL in a required column and no rejects option was given."""


def repair_invalid_utf8(lines: DataFrame) -> DataFrame:
    """Raw line bytes as text, each stray byte replaced by ``?``."""
    return lines.select("line_id", repair_utf8(F.col("data")).alias("text"),
                        (~F.is_valid_utf8(F.col("data"))).alias("repaired"))


def split_lines(texts: DataFrame) -> DataFrame:
    """Per line: its objects (``_objs``), and whether it is blank (``_blank``) or splits
    cleanly (``_clean``). Loaded rows and rejected lines both derive from this one pass."""
    objects = J.extract_objects(F.col("text"))
    all_parse = F.forall(objects, lambda o: J.is_single_object(o))
    return texts.select(
        "line_id", objects.alias("_objs"),
        J.is_json_blank(F.col("text")).alias("_blank"),
        (J.is_json_blank(J.residue_after_objects(F.col("text"))) & (F.size(objects) > 0) & all_parse)
        .alias("_clean"))


def objects_of(split: DataFrame) -> DataFrame:
    """One row per JSON object of a cleanly splitting line (``object_no`` is 1-based)."""
    return (split.where(F.col("_clean") & ~F.col("_blank"))
            .select("line_id", F.posexplode("_objs").alias("_pos", "object_text"))
            .select("line_id", (F.col("_pos") + 1).cast("int").alias("object_no"), "object_text"))


def unsplittable_of(split: DataFrame) -> DataFrame:
    """Line ids of lines that are neither blank nor a clean sequence of JSON objects."""
    return split.where(~F.col("_clean") & ~F.col("_blank")).select("line_id")


def split_concatenated_records(texts: DataFrame) -> DataFrame:
    """One row per JSON object of a cleanly splitting line (``object_no`` is 1-based)."""
    return objects_of(split_lines(texts))


def unsplittable_lines(texts: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a clean sequence of JSON objects."""
    return unsplittable_of(split_lines(texts))


def json_load_ignorecase(objects: DataFrame, columns=WAREHOUSE_COLUMNS) -> DataFrame:
    """Map each object's keys to columns ignoring case; the last matching key wins."""
    entries = objects.select("line_id", "object_no",
                             J.lower_keys(J.object_entries(F.col("object_text"))).alias("_e"))
    return entries.select("line_id", "object_no", *[J.last_value(F.col("_e"), c.lower()).alias(c) for c in columns])


def trim_blanks(rows: DataFrame, columns=WAREHOUSE_COLUMNS) -> DataFrame:
    """Drop trailing ASCII white space from every loaded string column."""
    return rows.select(*[trim_trailing_blanks(F.col(c)).alias(c) if c in columns else F.col(c)
                         for c in rows.columns])


def truncate_columns(rows: DataFrame, widths: dict[str, int] = WAREHOUSE_WIDTHS) -> DataFrame:
    """Cut every string to its column width in UTF-8 bytes, on a character boundary."""
    return rows.select(*[truncate_utf8(F.col(c), widths[c]).alias(c) if c in widths else F.col(c)
                         for c in rows.columns])


def cleanse(objects: DataFrame) -> DataFrame:
    """Case-blind mapping, trailing-blank trimming and width truncation of split objects."""
    return truncate_columns(trim_blanks(json_load_ignorecase(objects))).select(*LOADED_COLUMNS)


def json_gzip_load(lines: DataFrame) -> DataFrame:
    """The full cleansing load of archive lines, one row per object, nulls kept."""
    return cleanse(split_concatenated_records(repair_invalid_utf8(lines)))


def load_rows(lines: DataFrame) -> DataFrame:
    """The cleansed objects of archive lines, and one row without ``object_no`` for each line that does not split."""
    split = split_lines(repair_invalid_utf8(lines)).where(~F.col("_blank"))
    objects = split.select("line_id", F.posexplode_outer(F.when(F.col("_clean"), F.col("_objs"))).alias("_pos", "object_text"))
    return cleanse(objects.withColumn("object_no", (F.col("_pos") + 1).cast("int")))


def unsplit(rows: DataFrame) -> DataFrame:
    """The ids of lines that :func:`load_rows` could not split."""
    return rows.where("object_no is null").select("line_id")


def _null_columns(required=EVENT_FIELDS):
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    return F.concat_ws(",", *names)


def load_rejects(bad_lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Quarantine rows: the given unsplittable line ids, and objects with a NULL required column."""
    lines = bad_lines.select(
        "line_id", F.lit(None).cast("int").alias("object_no"), F.lit("unsplittable").alias("reason"),
        F.lit(None).cast("string").alias("null_columns"))
    any_null = F.lit(False)
    for c in EVENT_FIELDS:
        any_null = any_null | F.col(c).isNull()
    rows = loaded.where(any_null).select(
        "line_id", "object_no", F.lit("null_required").alias("reason"), _null_columns().alias("null_columns"))
    return lines.unionByName(rows)


def warehouse_load_rejects(lines: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Quarantine: unsplittable lines, and objects with a NULL required column."""
    split = split_lines(repair_invalid_utf8(lines))
    loaded = loaded if loaded is not None else cleanse(objects_of(split))
    return load_rejects(unsplittable_of(split), loaded)


def create_event_table(spark: SparkSession, table: str, location: str, buckets: int = 8, more: str = "") -> None:
    """Create the event table if absent: seven required text columns, bucketed by
    eventId and sorted by createdAt (the warehouse's distribution and sort keys).

    With ``more`` columns the last of them partitions the table.
    """
    cols = ", ".join(f"`{c}` STRING NOT NULL" for c in EVENT_FIELDS)
    partitions = f"PARTITIONED BY ({more.split()[-2]})" if more else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}{', ' * bool(more)}{more}) USING parquet {partitions} "
              f"CLUSTERED BY (eventId) SORTED BY (createdAt) INTO {int(buckets)} BUCKETS "
              f"LOCATION '{location}'")


def insert_events(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to the event table, columns that they lack as NULL.

    Rows are dealt to tasks by bucket first, so that a load adds one file to each bucket.
    """
    buckets = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in spark.table(table).columns]
    rows.select(*columns).repartition(int(buckets.data_type), "eventId").write.insertInto(table)


def add_ext_column(spark: SparkSession, table: str, column: str = "ext") -> None:
    """Add a nullable text column in place; rows written earlier read it as NULL.

    Fails, changing nothing, when the column already exists.
    """
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{column}` STRING)")


def append_events(spark: SparkSession, table: str, loaded: DataFrame, rejects_path: str | None = None,
                  bad_lines: DataFrame | None = None) -> DataFrame:
    """Append loaded rows to the event table after the NULL check.

    Without ``rejects_path`` a load holding any NULL in a required column fails
    as a whole and appends nothing. With it, those rows (and the line ids in
    ``bad_lines``, when given) go to the quarantine and the rest is appended.
    Returns the quarantined rows of this load.
    """
    loaded = loaded.persist()  # read twice: for the check or the quarantine, then to append
    try:
        return _append(spark, table, loaded, rejects_path, bad_lines)
    finally:
        loaded.unpersist()


def _append(spark: SparkSession, table: str, loaded: DataFrame, rejects_path: str | None, bad_lines: DataFrame | None) -> DataFrame | None:
    whole = loaded.dropna(subset=list(EVENT_FIELDS))
    rejects = None
    if rejects_path is None:
        if loaded.where(_null_columns() != "").limit(1).count():
            raise NullRequiredError(f"load into {table} holds NULL in a required column")
    else:
        no_lines = spark.createDataFrame([], "line_id bigint")
        rejects = load_rejects(bad_lines if bad_lines is not None else no_lines, loaded)
        rejects.write.mode("append").parquet(rejects_path)
    insert_events(spark, table, whole)
    return rejects


def load_archive(spark: SparkSession, table: str, lines: DataFrame, rejects_path: str) -> DataFrame:
    """Cleanse archive lines and append them to the event table with the rejects option.

    Lines are repaired, split and cleansed once, and kept while the table and the quarantine take their rows.
    """
    rows = load_rows(lines).persist()
    try:
        return _append(spark, table, rows.where("object_no is not null"), rejects_path, unsplit(rows))
    finally:
        rows.unpersist()


def append_parquet_by_position(spark: SparkSession, table: str, path: str) -> None:
    """Append Parquet files to a table matching columns by position, not by name.

    A file set whose column count differs from the table's fails and appends nothing.
    """
    incoming = spark.read.parquet(path)
    table_cols = [f.name for f in spark.table(table).schema.fields]
    if len(incoming.columns) != len(table_cols):
        raise ValueError(f"{path} has {len(incoming.columns)} columns, {table} has {len(table_cols)}")
    incoming.toDF(*table_cols).write.insertInto(table)


def error_count_by_action(events: DataFrame, message: str = "[error]") -> DataFrame:
    """Events per action whose errorMsg equals the message exactly."""
    return (events.where(F.col("errorMsg") == message)
            .groupBy("action").agg(F.count(F.lit(1)).alias("error_count")))
