"""HTTP ingest: hit counting, routing, event shaping, quarantine and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import json as J
from pulsegrid.functions.time import utc_text
from pulsegrid.schemas import EVENT_FIELDS

# Fields taken from a request body; createdAt is stamped by the server.
BODY_FIELDS = EVENT_FIELDS[:-1]


def hits_by_path(requests: DataFrame) -> DataFrame:
    """Requests per exact path, counted before any routing (partial counts per task)."""
    return requests.groupBy("path").agg(F.count(F.lit(1)).alias("hits"))


def route_event_posts(requests: DataFrame, method: str = "POST", path: str = "/event") -> DataFrame:
    """Requests that carry an event: exact method and exact path."""
    return (requests.where((F.col("http_method") == method) & (F.col("path") == path))
            .select("request_id", "received_at", "body"))


def _body_checks(routed: DataFrame) -> DataFrame:
    is_null_literal = F.regexp_like(F.col("body"), F.lit("^" + J.WS + "null" + J.WS + r"\z"))
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(~J.is_single_value("body"), F.lit("not_json"))
              .when(is_null_literal, F.lit("null_body")))
    return routed.withColumn("_reject", reason)


def rejected_event_bodies(routed: DataFrame) -> DataFrame:
    """Routed requests whose body is null, not JSON, or the JSON null; with the reason."""
    return (_body_checks(routed).where(F.col("_reject").isNotNull())
            .select("request_id", "received_at", "body", F.col("_reject").alias("reason")))


def _shaped(entry: Column) -> Column:
    """Falsy values blank; strings as they are; other values as JSON text."""
    falsy = (entry["kind"].isin("null") | (entry["value"] == "false") & (entry["kind"] == "boolean")
             | (entry["kind"] == "number") & (entry["value"].cast("double") == 0))
    return F.when(falsy, F.lit("")).otherwise(F.coalesce(entry["value"], F.lit("")))


def normalize_events(routed: DataFrame) -> DataFrame:
    """Shape accepted bodies into events; createdAt is the UTC receive time in milliseconds."""
    ok = _body_checks(routed).where(F.col("_reject").isNull())
    entries = ok.select("request_id", "received_at", J.typed_entries(F.col("body")).alias("_e"))
    fields = [_shaped(J.last_entry(F.col("_e"), f)).alias(f) for f in BODY_FIELDS]
    return entries.select(
        "request_id", *fields,
        utc_text(F.col("received_at")).alias("createdAt"))


def event_publish(events: DataFrame) -> DataFrame:
    """Stream records keyed by eventId; events without an eventId cannot be keyed and are skipped."""
    return (events.where(F.col("eventId") != "")
            .select("request_id", F.col("eventId").alias("key"),
                    F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS])).alias("value")))
