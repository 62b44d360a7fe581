import datetime as dt

from pyspark.sql import functions as F

from pulsegrid.operators import alerts as A
from pulsegrid.sources.tables import read_table
from tests import brute

UTC = dt.timezone.utc


def records_frame(spark, payloads, start=0, row_times=None):
    base = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
    rows = []
    for i, p in enumerate(payloads):
        t = base + dt.timedelta(seconds=i)
        rt = row_times[i] if row_times else t + dt.timedelta(seconds=1)
        rows.append((start + i, f"k{i}", "s1", p, t, rt))
    return spark.createDataFrame(rows, "record_id long, partition_key string, shard_id string, payload string, "
                                       "arrival_time timestamp, row_time timestamp")


def test_decode_matches_python_parser_on_odd_records(spark, odd_dir):
    records = read_table(spark, odd_dir, "event_records")
    got = {r["record_id"]: r.asDict() for r in A.decode_event_records(records).collect()}
    expected = {}
    for r in records.select("record_id", "payload").collect():
        fields = brute.decode_event(r["payload"])
        if fields is not None:
            expected[r["record_id"]] = fields
    assert set(got) == set(expected)
    for rid, fields in expected.items():
        assert {f: got[rid][f] for f in brute.EVENT_FIELDS} == fields, rid


def test_decode_edge_payloads(spark):
    # Made-up payloads for the test: valid, trailing text, two objects, case variants, types.
    payloads = ['{"eventId":"a","errorMsg":"[error]"}', '{"eventId":"b"} trailing', '{"eventId":"c"}{"x":1}',
                '', '  {"EventId":"d","eventId":"e","action":5,"userId":false,"bizId":null}  ', '[1]', 'null',
                '{"eventId":"f","eventId":"g","meta":{"a":[1,{"b":2}]}}', "{'eventId':'h'}"]
    got = {r["record_id"]: r for r in A.decode_event_records(records_frame(spark, payloads)).collect()}
    assert set(got) == {0, 4, 7}
    assert got[4]["eventId"] == "e" and got[4]["action"] == "5" and got[4]["userId"] == "false"
    assert got[4]["bizId"] is None and got[4]["createdAt"] is None
    assert got[7]["eventId"] == "g"


def test_start_time_skips_earlier_records(spark):
    frame = records_frame(spark, ['{"eventId":"a"}', '{"eventId":"b"}', '{"eventId":"c"}'])
    got = A.decode_event_records(frame, start_time="2026-03-02 00:00:01").select("eventId").collect()
    assert sorted(r[0] for r in got) == ["b", "c"]


def test_alert_and_warning_filters(spark):
    msgs = ["x [error] y", "[PANIC] boom", "worker [panic]", "db [ERROR]", "[Error] no", "error: no",
            "[ error ]", "", None, "disk WARNNING high", "WARNNING at start", "end warnning", "a\tWARNNING b",
            "a WARNING b", "slow warnning seen [error]", "a Warnning b"]
    payloads = ['{"eventId":"%d","errorMsg":%s}' % (i, "null" if m is None else '"%s"' % m.replace("\t", "\\t"))
                for i, m in enumerate(msgs)]
    decoded = A.decode_event_records(records_frame(spark, payloads))
    alerts = sorted(r["record_id"] for r in A.abnormal_events(decoded).collect())
    warns = sorted(r["record_id"] for r in A.warning_events(decoded).collect())
    assert alerts == [0, 1, 2, 3, 14]
    assert warns == [9, 14]


def test_decode_alerts_matches_python_on_odd_records(spark, odd_dir):
    records = read_table(spark, odd_dir, "event_records")
    got = {r["record_id"]: r.asDict() for r in A.decode_alerts(records).collect()}
    for r in records.select("record_id", "payload").collect():
        ok, fields = brute.decode_alert(r["payload"])
        row = got[r["record_id"]]
        assert row["decodable"] == ok, r["payload"]
        if ok:
            assert {f: row[f] for f in brute.EVENT_FIELDS} == fields


def _simulate_store(writes, reviews):
    """Sequential reading of the store rules: writes in record_id order."""
    first, store, reasons = {}, {}, {}
    for w in sorted(writes, key=lambda w: w["record_id"]):
        key = (w["eventId"], w["createdAt"])
        if w["eventId"] == "" or w["createdAt"] == "":
            reasons[w["record_id"]] = "empty_key"
            continue
        first.setdefault(key, w["row_time"])
        marks = [t for (e, c, t) in reviews if (e, c) == key and t > first[key]]
        frozen = min(marks) if marks else None
        if frozen is not None and w["row_time"] >= frozen:
            reasons[w["record_id"]] = "inspected"
            continue
        reasons[w["record_id"]] = "stored"
        store[key] = (w["record_id"], frozen)
    return store, reasons


def test_alert_store_matches_sequential_rules(spark, odd_dir):
    decoded = A.decode_event_records(read_table(spark, odd_dir, "event_records"))
    reviews_df = read_table(spark, odd_dir, "alert_reviews")
    judged = A.judged_alert_writes(decoded, reviews_df)
    writes = A.alert_writes(A.abnormal_events(decoded, keep_times=True)).collect()
    reviews = [(r["event_id"], r["created_at"], r["inspected_at"]) for r in reviews_df.collect()]
    store, reasons = _simulate_store([w.asDict() for w in writes], reviews)
    got_reasons = {r["record_id"]: r["reason"] for r in A.delivery_status(judged).collect()}
    assert got_reasons == reasons
    got_store = {(r["eventId"], r["createdAt"]): (r["record_id"], r["inspected_at"])
                 for r in A.alert_store(judged).collect()}
    assert got_store == store
    notes = A.alert_notifications(judged).collect()
    assert sorted(n["record_id"] for n in notes) == sorted(k for k, v in reasons.items() if v == "stored")
    assert len({n["record_id"] for n in notes}) == len(notes)


def test_inspection_freezes_key_and_empty_keys_fail(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
    payloads = ['{"eventId":"a","createdAt":"t1","errorMsg":"[error] 1"}',
                '{"eventId":"a","createdAt":"t1","errorMsg":"[error] 2"}',
                '{"eventId":"a","createdAt":"t1","errorMsg":"[error] 3"}',
                '{"eventId":"","createdAt":"t1","errorMsg":"[error]"}',
                '{"createdAt":"t9","errorMsg":"[PANIC]"}']
    row_times = [base, base + dt.timedelta(minutes=1), base + dt.timedelta(minutes=10), base, base]
    decoded = A.decode_event_records(records_frame(spark, payloads, row_times=row_times))
    reviews = spark.createDataFrame(
        [("a", "t1", base - dt.timedelta(minutes=1), "r1", None),   # before the first write: ignored
         ("a", "t1", base + dt.timedelta(minutes=5), "r2", None),
         ("a", "t1", base + dt.timedelta(minutes=5), "r2", None)],
        "event_id string, created_at string, inspected_at timestamp, reviewer string, note string")
    judged = A.judged_alert_writes(decoded, reviews)
    reasons = {r["record_id"]: r["reason"] for r in judged.collect()}
    assert reasons == {0: "stored", 1: "stored", 2: "inspected", 3: "empty_key", 4: "empty_key"}
    store = A.alert_store(judged).collect()
    assert len(store) == 1 and store[0]["record_id"] == 1 and store[0]["errorMsg"] == "[error] 2"
    assert store[0]["inspected_at"] == (base + dt.timedelta(minutes=5)).replace(tzinfo=None)
    statuses = {r["record_id"]: r["result"] for r in A.delivery_status(judged).collect()}
    assert statuses == {0: "OK", 1: "OK", 2: "failed", 3: "failed", 4: "failed"}


def test_newest_first_positions_and_limit(spark, odd_dir):
    decoded = A.decode_event_records(read_table(spark, odd_dir, "event_records"))
    store = A.alert_store(A.judged_alert_writes(decoded, read_table(spark, odd_dir, "alert_reviews")))
    rows = A.alerts_newest_first(store).orderBy("position").collect()
    expected = sorted(store.select("eventId", "createdAt").collect(), key=lambda r: r["eventId"])
    expected = sorted(expected, key=lambda r: r["createdAt"].encode("utf-32-be"), reverse=True)
    assert [(r["eventId"], r["createdAt"]) for r in rows] == [(r["eventId"], r["createdAt"]) for r in expected]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    top = A.alerts_newest_first(store, 3).orderBy("position").collect()
    assert [(r["position"], r["eventId"]) for r in top] == [(r["position"], r["eventId"]) for r in rows[:3]]


def test_message_round_trips_through_decoder(spark, odd_dir):
    decoded = A.decode_event_records(read_table(spark, odd_dir, "event_records"))
    judged = A.judged_alert_writes(decoded, read_table(spark, odd_dir, "alert_reviews"))
    notes = A.alert_notifications(judged)
    back = notes.select("record_id", F.from_json("message", "map<string,string>").alias("m")).collect()
    stored = {r["record_id"]: r for r in judged.where("reason = 'stored'").collect()}
    for r in back:
        assert r["m"] == {f: stored[r["record_id"]][f] for f in brute.EVENT_FIELDS}


def test_prefilter_keeps_escaped_markers(spark):
    # Made-up payloads: markers written with \u escapes must still be found.
    payloads = ['{"eventId":"a","errorMsg":"\\u005berror]"}', '{"eventId":"b","errorMsg":"x \\u0057ARNNING y"}',
                '{"eventId":"c","errorMsg":"plain"}', '{"eventId":"d","errorMsg":"[PANIC]"}']
    frame = records_frame(spark, payloads)
    alerts = A.abnormal_events(A.decode_event_records(frame, must_contain=A.ALERT_MARKERS))
    warns = A.warning_events(A.decode_event_records(frame, must_contain=A.WARNING_MARKERS))
    assert sorted(r["eventId"] for r in alerts.collect()) == ["a", "d"]
    assert [r["record_id"] for r in warns.collect()] == [1]
