import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from pulsegrid.functions.time import minute_of_text, time_step, utc_text
from pulsegrid.operators import alerts as A
from pulsegrid.operators import windows as Wn
from pulsegrid.sources.tables import read_table

UTC = dt.timezone.utc


def _floor(ts, step):
    epoch = dt.datetime(1970, 1, 1)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=micros - micros % (step * 1_000_000))


def test_time_step_floors_from_epoch(spark, odd_dir):
    records = read_table(spark, odd_dir, "event_records")
    for step in (60, 7):
        for r in Wn.time_step_records(records, step).join(records, "record_id").collect():
            assert r["arrival_step"] == _floor(r["arrival_time"], step)
            assert r["row_step"] == _floor(r["row_time"], step)


def test_time_functions_ignore_session_zone(spark):
    frame = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=UTC),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = frame.select(time_step(F.col("ts"), 3600).alias("s"),
                           utc_text(F.col("ts"), " ", "").alias("t"),
                           F.unix_micros(minute_of_text(F.lit("2026-03-02 23:59:59.5"))).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["t"] == "2026-03-02 23:59:59.999"
    assert row["m"] == int(dt.datetime(2026, 3, 2, 23, 59, tzinfo=UTC).timestamp() * 1_000_000)


def test_minute_of_text_forms(spark):
    texts = ["2026-03-02 00:41:45.413221", "2026-03-02 00:41:45", "2026-03-02T00:41:45", "2026-02-30 00:00:00",
             "2026-03-02 00:41:45.1234567", "garbage", None, "2026-03-02 00:41:60"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(minute_of_text(F.col("t"))).collect()]
    m = dt.datetime(2026, 3, 2, 0, 41)
    assert got == [m, m, None, None, None, None, None, None]


def test_warning_bursts_match_python_counts(spark, odd_dir):
    warnings = A.warning_events(A.decode_event_records(read_table(spark, odd_dir, "event_records")))
    counts = defaultdict(int)
    for r in warnings.collect():
        counts[(r["action"], _floor(r["row_time"], 60), _floor(r["arrival_time"], 60))] += 1
    got = {(r["action"], r["row_minute"], r["arrival_minute"]): r["action_warn_count"]
           for r in Wn.warning_bursts(warnings).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 10}
    assert Wn.warning_bursts(warnings, 12).count() <= len(got)


def test_burst_threshold_edges(spark):
    base = dt.datetime(2026, 3, 2, 1, 0, 5, tzinfo=UTC)
    rows = [(i, "a", " WARNNING ", "x", base, base) for i in range(9)]
    rows += [(100 + i, "b", " WARNNING ", "x", base, base) for i in range(10)]
    rows += [(200 + i, "c", " WARNNING ", "x", base + dt.timedelta(seconds=60 * (i % 2)), base) for i in range(10)]
    frame = spark.createDataFrame(rows, "record_id long, action string, errorMsg string, createdAt string, "
                                        "arrival_time timestamp, row_time timestamp")
    got = [(r["action"], r["action_warn_count"]) for r in Wn.warning_bursts(frame).collect()]
    assert got == [("b", 10)]


def test_ticker_average_matches_python(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "ticks")
    sums = defaultdict(lambda: [0.0, 0, 0])
    for r in ticks.collect():
        if r["event_time"] is None:
            continue
        ms = r["event_time"].replace(microsecond=r["event_time"].microsecond // 1000 * 1000)
        key = (r["ticker"], _floor(ms, 60) + dt.timedelta(minutes=1))
        sums[key][2] += 1
        if r["price"] is not None:
            sums[key][0] += r["price"]
            sums[key][1] += 1
    got = {(r["ticker"], r["event_time"]): r["price"]
           for r in Wn.ticker_tumbling_avg(Wn.ticker_stream_decode(ticks)).collect()}
    assert set(got) == set(sums)
    for key, (total, n, _) in sums.items():
        assert (got[key] is None) if n == 0 else abs(got[key] - total / n) < 1e-9


def test_watermark_report_matches_sequential_reading(spark, odd_dir):
    decoded = Wn.ticker_stream_decode(read_table(spark, odd_dir, "ticks"))
    rows = sorted(decoded.collect(), key=lambda r: (r["arrival_time"], r["event_time"], r["ticker"],
                                                    -1e300 if r["price"] is None else r["price"]))
    expected, best = [], None
    for r in rows:
        if best is not None:
            mark = best - dt.timedelta(seconds=5)
            if r["event_time"] < mark:
                end = _floor(r["event_time"], 60) + dt.timedelta(minutes=1)
                expected.append((r["ticker"], r["event_time"], "late_counted" if end > mark else "dropped"))
        best = r["event_time"] if best is None else max(best, r["event_time"])
    got = [(r["ticker"], r["event_time"], r["status"]) for r in Wn.watermark_late_data(decoded).collect()]
    assert sorted(got) == sorted(expected)
