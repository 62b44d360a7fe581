"""Jobs that run again over their own output, and jobs whose result is empty."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import alerts as A
from pulsegrid.schemas import EVENT_RECORDS, HTTP_REQUESTS, TICKS
from pulsegrid.sources.csv import read_csv_extract, write_csv_extract
from pulsegrid.sources.tables import read_table, read_table_stream
from pulsegrid.streaming import alerts, archive, ingest, windows
from pulsegrid.streaming.common import JobPaths

START = dt.datetime(2026, 3, 2)


def record(n, message, second, event="e"):
    at = START + dt.timedelta(seconds=second)
    payload = '{"eventId":"%s%d","action":"a","errorMsg":"%s","createdAt":"t%d"}' % (event, n, message, n)
    return {"record_id": n, "partition_key": "k", "shard_id": "s", "payload": payload, "arrival_time": at, "row_time": at}


def add(spark, base, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def test_warning_bursts_appear_once_over_restarts(spark, scratch):
    paths = JobPaths.under(f"{scratch}/job")

    def run():
        found = windows.run_warning_burst_job(read_table_stream(spark, scratch, "event_records", EVENT_RECORDS),
                                              read_table(spark, scratch, "event_records"), paths)
        return sorted((r.row_minute, r.action_warn_count) for r in found.collect())

    add(spark, scratch, "event_records", EVENT_RECORDS, [record(n, "x WARNNING y", n) for n in range(12)])
    first = [(START, 12)]
    assert run() == first and run() == first
    add(spark, scratch, "event_records", EVENT_RECORDS, [record(n, "x WARNNING y", 3600 + n) for n in range(11)])
    both = [*first, (START + dt.timedelta(hours=1), 11)]
    assert run() == both and run() == both


def test_ticker_windows_appear_once_over_restarts(spark, scratch):
    paths = JobPaths.under(f"{scratch}/job")

    def run():
        found = windows.run_ticker_job(read_table_stream(spark, scratch, "ticks", TICKS), read_table(spark, scratch, "ticks"), paths)
        return sorted((r.ticker, r.event_time, r.price, r.ticks) for r in found.collect())

    def tick(price, second):
        at = START + dt.timedelta(seconds=second)
        return {"ticker": "0700", "price": price, "event_time": at, "arrival_time": at}

    add(spark, scratch, "ticks", TICKS, [tick(1.0, 5), tick(2.0, 65)])
    ends = [START + dt.timedelta(minutes=m) for m in (1, 2, 61)]
    first = [("0700", ends[0], 1.0, 1), ("0700", ends[1], 2.0, 1)]
    assert run() == first and run() == first
    add(spark, scratch, "ticks", TICKS, [tick(4.0, 70), tick(9.0, 3601)])
    assert run() == [first[0], ("0700", ends[1], 3.0, 2), ("0700", ends[2], 9.0, 1)]


def test_alert_store_takes_reruns_and_late_reviews(spark, scratch):
    records = spark.createDataFrame([record(1, "[error]", 0), record(2, "[error]", 9)], EVENT_RECORDS)
    writes = A.alert_writes(A.abnormal_events(A.decode_event_records(records), keep_times=True))
    none = spark.createDataFrame([], "event_id string, created_at string, inspected_at timestamp")
    for batch in (0, 1):
        alerts.handle_alert_batch(writes, batch, none, scratch)
    assert alerts.notifications(spark, scratch).count() == alerts.statuses(spark, scratch).count() == 2
    late = spark.createDataFrame([("e1", "t1", START + dt.timedelta(seconds=5))], none.schema)
    found = {r.eventId: r.inspected_at for r in alerts.current_store(spark, scratch, late).collect()}
    assert found == {"e1": START + dt.timedelta(seconds=5), "e2": None}
    alerts.compact_store(spark, scratch, none)
    assert alerts.current_store(spark, scratch, late).count() == 2


@pytest.mark.parametrize("messages", [[], ["fine"]])
def test_no_alerts_requests_or_bursts(spark, scratch, messages):
    add(spark, scratch, "event_records", EVENT_RECORDS, [record(n, m, n) for n, m in enumerate(messages)])
    add(spark, scratch, "http_requests", HTTP_REQUESTS, [])
    reviews = spark.createDataFrame([], "event_id string, created_at string, inspected_at timestamp")
    records = read_table_stream(spark, scratch, "event_records", EVENT_RECORDS)
    store = alerts.run_alert_job(records, reviews, JobPaths.under(f"{scratch}/alerts"))
    assert store.count() == 0 and "inspected_at" in store.columns
    bursts = windows.run_warning_burst_job(records, read_table(spark, scratch, "event_records"), JobPaths.under(f"{scratch}/bursts"))
    assert bursts.count() == 0
    requests = read_table_stream(spark, scratch, "http_requests", HTTP_REQUESTS)
    assert ingest.run_ingest_job(requests, JobPaths.under(f"{scratch}/ingest")).count() == 0


def test_archive_keeps_line_breaks(spark, scratch):
    payloads = ['{"a":1}', '{\r\n"a":\n1}\r', "a\x1bnb\x1b\x1b\n", "", "\\n"]
    rows = [record(n, "", n) | {"payload": p} for n, p in enumerate(payloads)]
    add(spark, scratch, "event_records", EVENT_RECORDS, rows)
    back = archive.run_archive_job(read_table_stream(spark, scratch, "event_records", EVENT_RECORDS), JobPaths.under(f"{scratch}/job"))
    assert sorted(r.payload for r in back.collect()) == sorted(payloads)


def test_csv_keeps_values(spark, scratch):
    rows = [(" lead", 'say "hi", twice', "12345678901234567890", 1), ("trail ", "two\nlines", "7", 2), ("\\", "x", "8", None)]
    write_csv_extract(spark.createDataFrame(rows, "a string, b string, c string, n int"), f"{scratch}/csv")
    assert sorted(tuple(r) for r in read_csv_extract(spark, f"{scratch}/csv").collect()) == sorted(rows)


def test_archive_files_load_into_the_warehouse(spark, scratch):
    from pulsegrid.operators import warehouse as W
    add(spark, scratch, "event_records", EVENT_RECORDS, [record(n, "m", n) for n in range(5)])
    paths = JobPaths.under(f"{scratch}/job")
    archive.run_archive_job(read_table_stream(spark, scratch, "event_records", EVENT_RECORDS), paths)
    loaded = W.json_gzip_load(archive.read_archive_lines(spark, paths.out))
    assert loaded.select("line_id").distinct().count() == 5 and loaded.where(F.col("eventId").startswith("e")).count() == 5
