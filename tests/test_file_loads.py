from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import alerts as A
from pulsegrid.operators import warehouse as W
from pulsegrid.plans import queries, streams
from pulsegrid.schemas import EVENT_FIELDS, WAREHOUSE_COLUMNS
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming import alerts, warehouse
from pulsegrid.streaming.archive import utc_date, utc_hour
from pulsegrid.streaming.common import JobPaths
from pulsegrid.streaming.keyed_log import KeyedLog


def bag(rows):
    return Counter(map(tuple, rows.collect()))


def test_stream_of_archive_files_loads_every_record_once(spark, odd_dir):
    records = read_table(spark, odd_dir, "event_records").unionByName(read_table(spark, odd_dir, "partner_records"))
    lines = records.select(F.col("record_id").alias("line_id"), F.col("payload").cast("binary").alias("data"))
    expected = W.json_gzip_load(lines).dropna(subset=list(EVENT_FIELDS)).select(*WAREHOUSE_COLUMNS)
    assert bag(streams.archive_to_warehouse_stream(spark, odd_dir)) == bag(expected)


def test_files_offered_again_are_skipped(spark, odd_dir):
    lines = queries.archive_lines(spark, odd_dir)
    files = queries.warehouse_reload_idempotent(spark, odd_dir).collect()
    assert len(files) == len({r.file_key for r in files}) == lines.select("file_key").distinct().count()
    assert {r.load_no for r in files} <= {1, 2}
    assert all((r.load_no == 1) == r.file_key.startswith("raw/2026/03/02/") for r in files)
    assert sum(r.lines for r in files) == lines.count()
    assert sum(r.rows_loaded for r in files) == queries.warehouse_load_job(spark, odd_dir).count()
    assert sum(r.rejects for r in files) == queries.warehouse_load_rejects(spark, odd_dir).count()


def test_a_load_that_fails_midway_leaves_no_trace_in_the_table(spark, odd_dir, scratch, monkeypatch):
    lines = queries.archive_lines(spark, odd_dir)

    def fail(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as broken:
        broken.setattr(KeyedLog, "append", fail)
        with pytest.raises(OSError, match="away"):
            warehouse.load_new_files(lines, scratch)
    assert warehouse.event_table(spark, scratch).count() == 0
    warehouse.load_new_files(lines, scratch)
    assert bag(warehouse.event_table(spark, scratch)) == bag(queries.warehouse_load_job(spark, odd_dir).select(*WAREHOUSE_COLUMNS))


def test_batch_and_streamed_loads_fill_one_bucketed_table(spark, odd_dir, scratch):
    lines = queries.archive_lines(spark, odd_dir)
    warehouse.load_new_files(lines.where("line_id % 2 = 0").withColumn("file_key", F.concat("file_key", F.lit("-even"))), scratch, buckets=4)
    lines.where("line_id % 2 = 1").select("file_key", "line_id", "data").write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema("file_key string, line_id long, data binary").parquet(f"{scratch}/landing")
    both = warehouse.run_load_job(stream, JobPaths(scratch, f"{scratch}/checkpoint"))
    assert bag(both) == bag(queries.warehouse_load_job(spark, odd_dir).select(*WAREHOUSE_COLUMNS))
    files = spark.read.parquet(f"{scratch}/events").select(F.input_file_name().alias("f"), "load_id").distinct().groupBy("load_id").count().collect()
    assert len(files) == 2 and all(r["count"] <= 4 for r in files)


def test_compacted_store_equals_the_alert_store(spark, odd_dir):
    snapshot = queries.alert_store_compaction(spark, odd_dir)
    store = queries.alert_upsert(spark, odd_dir)
    assert bag(snapshot.select(*store.columns)) == bag(store)
    firsts = A.first_writes(A.alert_writes(A.abnormal_events(queries.alert_candidates(spark, odd_dir), keep_times=True)))
    assert bag(snapshot.select(*A.KEY, "first_row_time")) == bag(firsts.select(*A.KEY, "first_row_time"))


def test_missed_alerts_are_recovered_once(spark, odd_dir, scratch):
    records, reviews = read_table(spark, odd_dir, "event_records"), read_table(spark, odd_dir, "alert_reviews")
    archived = records.select(utc_date(F.col("arrival_time")).alias("arrival_date"), utc_hour(F.col("arrival_time")).alias("arrival_hour"), "payload")
    seen = A.decode_event_records(records.where("hour(arrival_time) >= 6"))
    alerts.handle_alert_batch(A.alert_writes(A.abnormal_events(seen, keep_times=True)), 0, reviews, scratch)
    before, notes = alerts.current_store(spark, scratch, reviews).collect(), alerts.notifications(spark, scratch).count()
    missed = archived.where("arrival_hour < 6")
    added = alerts.recover_alerts(missed, scratch).collect()
    assert added and alerts.recover_alerts(missed, scratch).collect() == []
    store = alerts.current_store(spark, scratch, reviews)
    assert set(before) <= set(store.collect())
    assert bag(store.select(*A.KEY)) == bag(queries.alert_upsert(spark, odd_dir).select(*A.KEY))
    assert alerts.notifications(spark, scratch).count() == notes + len(added)
    alerts.compact_store(spark, scratch, reviews)
    assert alerts.current_store(spark, scratch, reviews).count() == store.count()
