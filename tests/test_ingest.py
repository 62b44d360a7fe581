import datetime as dt
import json
from collections import Counter

from pulsegrid.operators import ingest as I
from pulsegrid.sources.tables import read_table
from tests import brute

UTC = dt.timezone.utc


def _shape(v):
    if v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0):
        return ""
    if isinstance(v, str):
        return v
    return brute.json_text(v)


def _expected_event(body):
    value, ok = brute.loads_strict(body)
    if body is None or not ok or value is None:
        return None
    pairs = brute.loads_pairs(body) if isinstance(value, dict) else []
    out = {}
    for f in I.BODY_FIELDS:
        vals = [v for k, v in (pairs or []) if k == f]
        out[f] = _shape(vals[-1]) if vals else ""
    return out


def test_hits_by_path_counts_every_request(spark, odd_dir):
    requests = read_table(spark, odd_dir, "http_requests")
    got = {r["path"]: r["hits"] for r in I.hits_by_path(requests).collect()}
    assert got == dict(Counter(r["path"] for r in requests.select("path").collect()))


def test_routing_normalising_and_quarantine_partition_the_posts(spark, odd_dir):
    requests = read_table(spark, odd_dir, "http_requests")
    routed = I.route_event_posts(requests)
    raw = requests.collect()
    expected_routed = {r["request_id"] for r in raw if r["http_method"] == "POST" and r["path"] == "/event"}
    assert {r["request_id"] for r in routed.collect()} == expected_routed
    events = {r["request_id"]: r.asDict() for r in I.normalize_events(routed).collect()}
    rejects = {r["request_id"]: r["reason"] for r in I.rejected_event_bodies(routed).collect()}
    assert set(events).isdisjoint(rejects) and set(events) | set(rejects) == expected_routed
    for r in raw:
        if r["request_id"] not in expected_routed:
            continue
        expected = _expected_event(r["body"])
        if expected is None:
            value, ok = brute.loads_strict(r["body"])
            assert rejects[r["request_id"]] == ("not_json" if r["body"] is not None and not ok else "null_body")
        else:
            got = events[r["request_id"]]
            assert {f: got[f] for f in I.BODY_FIELDS} == expected, r["body"]
            assert got["createdAt"] == r["received_at"].strftime("%Y-%m-%dT%H:%M:%S.") + \
                f"{r['received_at'].microsecond // 1000:03d}Z"


def test_falsy_values_and_non_objects(spark):
    # Made-up request bodies for the test.
    bodies = ['{"eventId":"e1","action":0,"userId":"0","objectId":false,"bizId":null,"errorMsg":""}',
              '{"eventId":"e2","action":5,"userId":true,"objectId":{"b":1, "a":[2]},"bizId":[1,2],"errorMsg":-0.0}',
              '[1,2]', '"text"', 'null', '', '{"eventId":', '{"a":1} tail', None, '  7  ']
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(i, base + dt.timedelta(milliseconds=1500 * i, microseconds=999), "POST", "/event", b)
            for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "request_id long, received_at timestamp, http_method string, path string, "
                                        "body string")
    events = {r["request_id"]: r for r in I.normalize_events(I.route_event_posts(frame)).collect()}
    rejects = {r["request_id"]: r["reason"] for r in I.rejected_event_bodies(I.route_event_posts(frame)).collect()}
    assert rejects == {4: "null_body", 5: "not_json", 6: "not_json", 7: "not_json", 8: "null_body"}
    e1, e2 = events[0], events[1]
    assert (e1["action"], e1["userId"], e1["objectId"], e1["bizId"], e1["errorMsg"]) == ("", "0", "", "", "")
    assert (e2["action"], e2["userId"], e2["objectId"], e2["bizId"], e2["errorMsg"]) == \
        ("5", "true", '{"b":1,"a":[2]}', "[1,2]", "")
    assert all(events[i]["eventId"] == "" for i in (2, 3, 9))
    assert e2["createdAt"] == "2026-03-02T00:00:01.500Z"
    published = {r["request_id"]: r for r in I.event_publish(I.normalize_events(I.route_event_posts(frame))).collect()}
    assert set(published) == {0, 1}
    assert json.loads(published[1]["value"]) == {f: e2[f] for f in brute.EVENT_FIELDS}
