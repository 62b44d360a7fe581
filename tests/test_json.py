"""Made-up JSON texts that strict parsing must accept, reject or keep as spelt."""

from pyspark.sql import functions as F

from pulsegrid.functions import json as J
from pulsegrid.operators import alerts as A
from pulsegrid.operators import ingest as I
from pulsegrid.operators import warehouse as W


def nested(depth):
    return '{"eventId":"e%d","errorMsg":"[ERROR]","createdAt":"t","x":%s%s}' % (depth, '{"a":[' * depth, "]}" * depth)


def test_deep_values_pass_every_reader(spark):
    depths = (9, 20, 60)
    records = spark.createDataFrame([(d, nested(d)) for d in depths], "record_id long, payload string") \
        .withColumn("arrival_time", F.current_timestamp()).withColumn("row_time", F.current_timestamp())
    assert A.abnormal_events(A.decode_event_records(records)).count() == 3
    assert A.decode_alerts(records).where("decodable").count() == 3
    bodies = records.select(F.col("record_id").alias("request_id"), F.col("arrival_time").alias("received_at"), F.col("payload").alias("body"))
    assert {r.eventId for r in I.normalize_events(bodies).collect()} == {"e9", "e20", "e60"}
    lines = spark.createDataFrame([(1, "".join(map(nested, depths)).encode())], "line_id long, data binary")
    assert W.json_gzip_load(lines).count() == 3 and W.warehouse_load_rejects(lines).where("reason = 'unsplittable'").count() == 0


def test_one_value_only(spark):
    texts = {'{"a":1} x': False, '{"a":1}{"b":2}': False, '{"a":1},"v":{"b":2}': False, '\n{"a":{"b":1,"b":2}}\r\n': True, "5": True, '"s"': True,
             "": False, " ": False, "[1,]": False, "tru": False, '{"a":01}': False, '{"a":"\\u00e9 } {"}': True}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in frame.select("t", J.is_single_value("t").alias("ok")).collect()} == texts


def test_numbers_keep_their_spelling(spark):
    text = '{"a":1e5,"b":1.50,"c":"x 1, 2","d":{"q":1.50,"a":1,"a":2},"e":12345678901234567890.123,"f":null,"g":[-0,"7"],"h":"3"}'
    row = spark.createDataFrame([(text,)], "t string").select(J.object_entries("t").alias("e"), J.typed_entries("t").alias("y")).first()
    values = {"a": "1e5", "b": "1.50", "c": "x 1, 2", "d": '{"q":1.50,"a":1,"a":2}', "e": "12345678901234567890.123", "f": None,
              "g": '[-0,"7"]', "h": "3"}
    assert {e.key: e.value for e in row.e} == values == {e.key: e.value for e in row.y}
    assert [e.kind for e in row.y] == ["number", "number", "string", "object", "number", "null", "array", "string"]


def test_reserved_characters_stay(spark):
    held = "a\ufdd0b\ufdd1c\ufdd2d\ufdd20"
    text = '{"eventId":"' + held + '","action":"\\ufdd1\\\\ufdd1\\\\\\uFDD20","bizId":{"x":["' + held + '",1.50]},"userId":7,"objectId":"[ERROR]"}'
    expected = {"eventId": held, "action": "\ufdd1\\ufdd1\\\ufdd20", "bizId": '{"x":["' + held + '",1.50]}', "userId": "7", "objectId": "[ERROR]"}
    frame = spark.createDataFrame([(1, text)], "record_id long, payload string")
    row = frame.select(J.object_entries("payload").alias("e"), J.typed_entries("payload").alias("y")).first()
    assert {e.key: e.value for e in row.e} == expected == {e.key: e.value for e in row.y}
    times = frame.withColumns({"arrival_time": F.current_timestamp(), "row_time": F.current_timestamp()})
    decoded = A.decode_event_records(times).first().asDict()
    assert {k: decoded[k] for k in expected} == expected


def test_payloads_are_parsed_once(spark):
    times = spark.createDataFrame([(1, "{}")], "record_id long, payload string").withColumns({"arrival_time": F.current_timestamp(), "row_time": F.current_timestamp()})
    alerts = A.abnormal_events(A.decode_event_records(times, must_contain=A.ALERT_MARKERS))
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(eventId") == 1
