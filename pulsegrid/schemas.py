"""Record layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a behaviour event, in stream and warehouse order.
EVENT_FIELDS = ("eventId", "action", "userId", "objectId", "bizId", "errorMsg", "createdAt")

# Warehouse column widths in UTF-8 bytes (the table's VARCHAR sizes).
WAREHOUSE_WIDTHS = {
    "eventId": 64, "action": 256, "userId": 64, "objectId": 64, "bizId": 64,
    "errorMsg": 1024, "createdAt": 32, "ext": 100,
}
WAREHOUSE_COLUMNS = EVENT_FIELDS + ("ext",)

EVENT_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("row_time", T.TimestampType()),
])

HTTP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

CLAIMS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("incident_date", T.DateType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("collision_type", T.StringType()),
    T.StructField("incident_severity", T.StringType()),
    T.StructField("authorities_contacted", T.StringType()),
    T.StructField("incident_hour", T.IntegerType()),
    T.StructField("num_vehicles_involved", T.IntegerType()),
    T.StructField("num_injuries", T.IntegerType()),
    T.StructField("num_witnesses", T.IntegerType()),
    T.StructField("police_report_available", T.StringType()),
    T.StructField("vehicle_claim", T.DoubleType()),
    T.StructField("injury_claim", T.DoubleType()),
    T.StructField("total_claim_amount", T.DoubleType()),
    T.StructField("fraud", T.IntegerType()),
])
