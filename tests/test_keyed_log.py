import pytest
from pyspark.sql import functions as F

from pulsegrid.streaming import alerts, keyed_log
from pulsegrid.streaming.common import path_exists

SCHEMA = "k string, n long"


def batch(spark, n, size=20):
    return spark.range(n * size, (n + 1) * size).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(n).cast("long").alias("n"))


def test_lookups_stay_small_and_rows_stay_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_log, "ROWS_PER_PART", 50)
    monkeypatch.setattr(keyed_log, "MERGE_RUNS", 4)
    log = keyed_log.KeyedLog(spark, scratch, ["k"], SCHEMA)
    read = []
    for n in range(30):
        found = log.lookup(spark.createDataFrame([("k1",), ("k999",)], "k string"), before=n)
        assert found.where("k = 'k1'").count() == (n > 0)
        read.append(found.count())
        log.append(batch(spark, n), n)
    assert max(read[15:]) <= 2 * max(read[:15]) and len(log.runs()) < 10
    assert log.read().count() == log.read().distinct().count() == 600
    assert all(path_exists(spark, r.path) for r in log.runs())


def test_a_repeated_batch_replaces_its_first_attempt(spark, scratch):
    log = keyed_log.KeyedLog(spark, scratch, ["k"], SCHEMA)
    for n in (0, 1, 1, 2):
        assert log.lookup(batch(spark, n), before=n).count() == 20 * n
        log.append(batch(spark, n), n)
    log.append(spark.createDataFrame([], SCHEMA), 3)
    assert log.read().count() == 60 and len(log.runs()) == 4


def test_a_merge_that_fails_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_log, "MERGE_RUNS", 2)
    log = keyed_log.KeyedLog(spark, scratch, ["k"], SCHEMA, combine=lambda rows: rows.select("k", F.raise_error(F.lit("stop")).cast("long").alias("n")))
    log.append(batch(spark, 0), 0)
    log.append(batch(spark, 1), 1)
    with pytest.raises(Exception, match="stop"):
        log.append(batch(spark, 2), 2)
    log.combine = lambda rows: rows.groupBy("k").agg(F.max("n").alias("n"))
    assert log.read().count() == 40
    log.append(batch(spark, 2), 2)
    assert log.read().count() == 60 and len(log.runs()) == 2


def test_compaction_removes_superseded_writes(spark, scratch):
    none = spark.createDataFrame([], "event_id string, created_at string, inspected_at timestamp, reviewer string, note string")

    def writes(n):
        return spark.createDataFrame([(n, "e", "a", "u", "o", "b", f"[error] {n}", "t")], "record_id long, eventId string, action string, userId string, "
                                     "objectId string, bizId string, errorMsg string, createdAt string").withColumn("row_time", F.timestamp_seconds(F.lit(n)))
    for n in range(3):
        alerts.handle_alert_batch(writes(n), n, none, scratch)
    reader = alerts.current_store(spark, scratch, none)
    alerts.compact_store(spark, scratch, none)
    assert reader.first().errorMsg == "[error] 2"  # it was planned before the compaction
    alerts.handle_alert_batch(writes(3), 3, none, scratch)
    alerts.compact_store(spark, scratch, none, exclusive=True)
    assert not any(path_exists(spark, f"{scratch}/accepted/batch_id={n}") for n in range(4))
    assert alerts.current_store(spark, scratch, none).first().errorMsg == "[error] 3"
    alerts.handle_alert_batch(writes(4), 4, none, scratch)
    assert alerts.current_store(spark, scratch, none).first().errorMsg == "[error] 4"
