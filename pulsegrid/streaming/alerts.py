"""Continuous alert job: decode, filter, upsert the alert store, notify, acknowledge.

Per micro-batch (``foreachBatch``) the writes are judged against the first
writes of earlier batches and the on-call reviews, then four tables get the
batch's partition: accepted writes (the store's log), first writes per key,
the notification outbox and the delivery statuses. The current store is the
latest accepted write per key of the log. Replaying a batch id rewrites the
same partitions, so a restart adds no notification and no status twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import alerts as A
from pulsegrid.streaming.common import (JobPaths, latest_snapshot, list_committed, list_folders, read_batches, remove_written, run_to_end,
                                        with_trigger, write_batch_partition, write_snapshot)
from pulsegrid.streaming.keyed_log import KeyedLog

FIRSTS_SCHEMA = "eventId string, createdAt string, first_record_id long, first_row_time timestamp"
ACCEPTED_SCHEMA = "record_id long, " + ", ".join(f"{f} string" for f in A.EVENT_FIELDS) + ", row_time timestamp"
OUTBOX_SCHEMA = "record_id long, eventId string, createdAt string, message string"
STATUS_SCHEMA = "record_id long, result string, reason string"
# The archive keeps no record ids; a recovered alert has this one, which any later write of its key exceeds.
RECOVERED_ID = -1


def first_writes(spark: SparkSession, out: str) -> KeyedLog:
    """The first write of every key that the store has seen."""
    return KeyedLog(spark, f"{out}/first_writes", list(A.KEY), FIRSTS_SCHEMA)


def unjudged(writes: DataFrame, statuses: DataFrame) -> DataFrame:
    """The writes whose record ids have no status yet.

    Record ids mostly rise with time, so only files of statuses that reach into the
    range of these writes are read.
    """
    low, high = writes.agg(F.min("record_id"), F.max("record_id")).first()
    if low is None:
        return writes
    return writes.join(statuses.where(F.col("record_id").between(low, high)).select("record_id"), "record_id", "left_anti")


def handle_alert_batch(batch: DataFrame, batch_id: int, reviews: DataFrame, out: str) -> None:
    """Judge one batch of alert writes and write its four output partitions.

    Serves the stream's micro-batches and batch loads alike: a batch load is one
    more batch id on the same tables, so later runs keep updating the store.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    writes = unjudged(batch, read_batches(spark, f"{out}/status", STATUS_SCHEMA, before=batch_id)).persist()
    try:
        batch_firsts = A.first_writes(writes).persist()
        prior = first_writes(spark, out).lookup(batch_firsts, before=batch_id)
        new_firsts = batch_firsts.join(prior.select(*A.KEY), list(A.KEY), "left_anti")
        firsts = prior.join(batch_firsts.select(*A.KEY), list(A.KEY), "left_semi").unionByName(new_firsts)
        judged = A.judge_writes(writes, firsts, reviews).persist()
        first_writes(spark, out).append(new_firsts, batch_id)
        write_batch_partition(
            judged.where(F.col("reason") == "stored")
            .select("record_id", *A.EVENT_FIELDS, "row_time"), f"{out}/accepted", batch_id)
        write_batch_partition(A.alert_notifications(judged), f"{out}/outbox", batch_id)
        write_batch_partition(A.delivery_status(judged), f"{out}/status", batch_id)
        judged.unpersist()
        batch_firsts.unpersist()
    finally:
        writes.unpersist()
        batch.unpersist()


def start_alert_job(records_stream: DataFrame, reviews: DataFrame, paths: JobPaths,
                    trigger_seconds: int | None = None):
    """Start the alert job on a stream of event records."""
    decoded = A.decode_event_records(records_stream, must_contain=A.ALERT_MARKERS)
    writes = A.alert_writes(A.abnormal_events(decoded, keep_times=True))
    writer = (writes.writeStream
              .foreachBatch(lambda df, bid: handle_alert_batch(df, bid, reviews, paths.out))
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def _accepted_since_snapshot(spark: SparkSession, out: str) -> DataFrame:
    accepted = read_batches(spark, f"{out}/accepted", ACCEPTED_SCHEMA)
    snapshot = latest_snapshot(spark, f"{out}/store_snapshots")
    if snapshot is None:
        return accepted.drop("batch_id").withColumn("compacted", F.lit(False))
    path, upto = snapshot
    newer = accepted.where((F.col("batch_id") > upto) | (F.col("batch_id") < 0)).drop("batch_id")  # recovered alerts count down from -1
    return (spark.read.schema(ACCEPTED_SCHEMA).parquet(path).withColumn("compacted", F.lit(True))
            .unionByName(newer.withColumn("compacted", F.lit(False))))


def _stored_writes(spark: SparkSession, out: str, reviews: DataFrame) -> DataFrame:
    """Accepted writes that hold under the present reviews. Compacted ones stay: what they replaced is gone."""
    firsts = first_writes(spark, out).read()
    judged = A.judge_writes(_accepted_since_snapshot(spark, out), firsts, reviews)
    return judged.where((F.col("reason") == "stored") | F.col("compacted"))


def current_store(spark: SparkSession, out: str, reviews: DataFrame) -> DataFrame:
    """The alert store: per key, the accepted write with the largest record id.

    Reviews count as they stand now: one that arrived after a write was accepted
    still shows, and takes back writes processed at or after it. Reads the latest
    store snapshot and only the accepted writes of later batches.
    """
    return A.store_from_accepted(_stored_writes(spark, out, reviews))


def compact_store(spark: SparkSession, out: str, reviews: DataFrame, exclusive: bool = False) -> str | None:
    """Snapshot the store up to the last written batch, one row per key, and remove the writes that it replaces.
    Returns the snapshot path, or None if nothing is new.

    Beside the write, a row holds ``first_row_time``, the time of the key's first write, and
    ``inspected_at`` as the reviews have it now. Reviews that arrive later still apply to it.

    Old files go only once the snapshot is complete, so a compaction that fails leaves the store as it was.
    Queries may still be reading what this snapshot replaces, so that stays until the next compaction. It goes at
    once if nobody else reads the store (``exclusive``).
    """
    batches, snapshots = list_folders(spark, f"{out}/accepted", "batch_id="), list_committed(spark, f"{out}/store_snapshots", "upto=")
    before = latest_snapshot(spark, f"{out}/store_snapshots")
    if not exclusive:
        batches = [b for b in batches if before and int(b.rsplit("=", 1)[1]) <= before[1]]
        snapshots = [s for s in snapshots if s != before[0]]
    upto = read_batches(spark, f"{out}/accepted", ACCEPTED_SCHEMA).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    firsts = first_writes(spark, out).read().select(*A.KEY, "first_row_time")
    rows = _stored_writes(spark, out, reviews).withColumnRenamed("frozen_at", "inspected_at").drop("reason", "compacted")
    snapshot = rows.groupBy(*A.KEY).agg(F.max_by(F.struct(*rows.columns), "record_id").alias("_w")).select("_w.*")
    path = write_snapshot(snapshot.join(firsts, list(A.KEY)), f"{out}/store_snapshots", upto)
    if path:
        remove_written(spark, batches + snapshots)
    return path


def store_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the latest compaction."""
    schema = ACCEPTED_SCHEMA + ", inspected_at timestamp, first_row_time timestamp"
    snapshot = latest_snapshot(spark, f"{out}/store_snapshots")
    rows = spark.read.schema(schema).parquet(snapshot[0]) if snapshot else spark.createDataFrame([], schema)
    return rows.select(*A.EVENT_FIELDS, "inspected_at", "record_id", "first_row_time")


def recover_alerts(archived: DataFrame, out: str) -> DataFrame:
    """Add the alerts of archived payloads that the store lacks, each with one notification.

    ``archived`` holds the hours that the alert job missed, as ``read_archive`` returns them.
    Of several records of one key, the greatest payload supplies the row, written in the
    first of their archive hours. Keys that the store has stay as they are. First writes
    are written last, so a run that failed midway is repeated in the same place.
    Returns the added alerts.
    """
    spark = archived.sparkSession
    log = first_writes(spark, out)
    known, batch_id = log.read(), min([0, *(run.first for run in log.runs())]) - 1
    hour = F.timestamp_seconds((F.unix_date("arrival_date") * 24 + F.col("arrival_hour")) * 3600)
    records = archived.select(F.col("payload").alias("record_id"), "payload", hour.alias("arrival_time"), hour.alias("row_time"))
    decoded = A.decode_event_records(records, must_contain=A.ALERT_MARKERS)
    writes = A.alert_writes(A.abnormal_events(decoded, keep_times=True)).where("eventId <> '' and createdAt <> ''")
    others = F.struct(*[f for f in A.EVENT_FIELDS if f not in A.KEY])
    added = (writes.groupBy(*A.KEY).agg(F.max_by(others, "record_id").alias("_w"), F.min("row_time").alias("row_time"))
             .join(known.select(*A.KEY), list(A.KEY), "left_anti")
             .select(F.lit(RECOVERED_ID).cast("long").alias("record_id"), *A.KEY, "_w.*", "row_time")
             .select("record_id", *A.EVENT_FIELDS, "row_time").persist())
    write_batch_partition(added, f"{out}/accepted", batch_id)
    write_batch_partition(A.alert_notifications(added.withColumn("reason", F.lit("stored"))), f"{out}/outbox", batch_id)
    log.append(added.select(*A.KEY, F.col("record_id").alias("first_record_id"), F.col("row_time").alias("first_row_time")), batch_id)
    added.unpersist()
    return read_batches(spark, f"{out}/accepted", ACCEPTED_SCHEMA).where(F.col("batch_id") == batch_id).select(*A.EVENT_FIELDS)


def notifications(spark: SparkSession, out: str) -> DataFrame:
    """The notification outbox."""
    return read_batches(spark, f"{out}/outbox", OUTBOX_SCHEMA).drop("batch_id")


def statuses(spark: SparkSession, out: str) -> DataFrame:
    """The delivery statuses."""
    return read_batches(spark, f"{out}/status", STATUS_SCHEMA).drop("batch_id")


def run_alert_job(records_stream: DataFrame, reviews: DataFrame, paths: JobPaths) -> DataFrame:
    """Drain the available records and return the final store."""
    run_to_end(lambda: start_alert_job(records_stream, reviews, paths))
    return current_store(records_stream.sparkSession, paths.out, reviews)
