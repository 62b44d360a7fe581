"""Event-stream decoding, alert filters and the alert store.

The alert store keeps, per ``(eventId, createdAt)``, the last accepted write.
A key's first write fixes the time ``F``; the earliest on-call inspection after
``F`` freezes the key, and writes processed at or after that inspection are
refused. Everything is set-based: grouping by key with partial aggregation, so
one hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import json as J
from pulsegrid.functions.order import with_position
from pulsegrid.schemas import EVENT_FIELDS

# Literal alert markers matched inside errorMsg (case-sensitive, brackets literal).
ALERT_MARKERS = ("[PANIC]", "[panic]", "[ERROR]", "[error]")
# The misspelt warning marker, with one space on each side, in both spellings.
WARNING_MARKERS = (" WARNNING ", " warnning ")

KEY = ("eventId", "createdAt")


def decode_event_records(records: DataFrame, start_time=None, must_contain: Sequence[str] | None = None) -> DataFrame:
    """Decode each record's payload into the seven event fields (exact key names).

    Only payloads that are exactly one JSON object give a row. A string value is
    taken as is, other values become their JSON text, absent keys and JSON null
    give NULL; for a repeated key the last one wins. ``start_time`` skips records
    that arrived before it. ``must_contain`` declares that only events whose
    errorMsg holds one of these markers are wanted, which lets most payloads be
    skipped before they are parsed.
    """
    if start_time is not None:
        records = records.where(F.col("arrival_time") >= F.lit(start_time).cast("timestamp"))
    if must_contain:
        records = records.where(J.may_decode_to_contain(F.col("payload"), must_contain))
    # A generator's output stands for itself: later filters on a field do not copy the parse into their conditions.
    fields = (records.where(J.object_shape(F.col("payload")))
              .select("record_id", F.inline(F.array(J.parse_fields(F.col("payload"), EVENT_FIELDS))), "arrival_time", "row_time")
              .where(F.col(J.CORRUPT).isNull()))
    return fields.select("record_id", *[J.parsed_field(f).alias(f) for f in EVENT_FIELDS], "arrival_time", "row_time")


def contains_any(column: str, markers: Sequence[str]):
    cond = F.lit(False)
    for marker in markers:
        cond = cond | F.col(column).contains(marker)
    return F.coalesce(cond, F.lit(False))


def abnormal_events(decoded: DataFrame, markers: Sequence[str] = ALERT_MARKERS,
                    keep_times: bool = False) -> DataFrame:
    """Events whose errorMsg contains one of the literal alert markers."""
    cols = ["record_id", *EVENT_FIELDS] + (["arrival_time", "row_time"] if keep_times else [])
    return decoded.where(contains_any("errorMsg", markers)).select(*cols)


def warning_events(decoded: DataFrame, markers: Sequence[str] = WARNING_MARKERS) -> DataFrame:
    """Events whose errorMsg holds the misspelt warning marker between spaces."""
    return (decoded.where(contains_any("errorMsg", markers))
            .select("record_id", "action", "errorMsg", "createdAt", "arrival_time", "row_time"))


def decode_alerts(records: DataFrame) -> DataFrame:
    """Decode delivered records as the alert handler does.

    Keys match the field names without regard to case; the last matching key
    holding a string wins and JSON nulls are skipped; no such key gives ``""``.
    A record is undecodable (all fields NULL) when it is not one JSON object or
    a matching key holds a number, boolean, object or array.
    """
    entries = J.typed_entries(F.col("payload"))
    parsed = records.select(
        "record_id", (J.object_shape(F.col("payload")) & entries.isNotNull()).alias("_ok"),
        J.lower_keys(entries).alias("_e"))
    values, bad = [], F.lit(False)
    for field in EVENT_FIELDS:
        matches = F.filter(F.col("_e"), _key_is(field.lower()))
        bad = bad | F.exists(matches, lambda x: ~x["kind"].isin("string", "null"))
        strings = F.filter(matches, lambda x: x["kind"] == F.lit("string"))
        values.append((field, F.coalesce(F.try_element_at(strings, F.lit(-1))["value"], F.lit(""))))
    decodable = F.col("_ok") & ~F.coalesce(bad, F.lit(False))
    return parsed.select(
        "record_id", decodable.alias("decodable"),
        *[F.when(decodable, v).alias(name) for name, v in values])


def _key_is(lower_name: str):
    def match(entry):
        return entry["key"] == F.lit(lower_name)
    return match


def alert_writes(abnormal: DataFrame) -> DataFrame:
    """Alert-store writes: abnormal events with NULL fields read as empty strings."""
    return abnormal.select(
        "record_id", *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in EVENT_FIELDS], "row_time")


def first_writes(writes: DataFrame) -> DataFrame:
    """Per non-empty key, the record id and row_time of its first write."""
    return (writes.where((F.col("eventId") != "") & (F.col("createdAt") != ""))
            .groupBy(*KEY)
            .agg(F.min("record_id").alias("first_record_id"),
                 F.min_by("row_time", "record_id").alias("first_row_time")))


def freeze_times(firsts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per key, the earliest inspection strictly after its first write (``T``)."""
    marks = reviews.select(F.col("event_id").alias("eventId"), F.col("created_at").alias("createdAt"),
                           "inspected_at")
    return (firsts.join(marks, list(KEY))
            .where(F.col("inspected_at") > F.col("first_row_time"))
            .groupBy(*KEY).agg(F.min("inspected_at").alias("frozen_at")))


def judge_writes(writes: DataFrame, firsts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Give every write a reason: ``empty_key``, ``inspected`` or ``stored``.

    ``firsts`` must hold the first write of every key seen so far (including the
    writes being judged), so a batch can be judged against earlier batches.
    """
    frozen = freeze_times(firsts, reviews)
    judged = writes.join(frozen, list(KEY), "left")
    reason = (F.when((F.col("eventId") == "") | (F.col("createdAt") == ""), F.lit("empty_key"))
              .when(F.col("frozen_at").isNotNull() & (F.col("row_time") >= F.col("frozen_at")),
                    F.lit("inspected"))
              .otherwise(F.lit("stored")))
    return judged.withColumn("reason", reason)


def store_from_accepted(accepted: DataFrame) -> DataFrame:
    """Current store: per key, the accepted write with the largest record id."""
    latest = F.max_by(F.struct(*[F.col(f) for f in EVENT_FIELDS if f not in KEY], "record_id",
                               "frozen_at"), "record_id")
    return (accepted.groupBy(*KEY).agg(latest.alias("_w"))
            .select(*[F.col(f) if f in KEY else F.col("_w")[f].alias(f) for f in EVENT_FIELDS],
                    F.col("_w.frozen_at").alias("inspected_at"), F.col("_w.record_id").alias("record_id")))


def judged_alert_writes(decoded: DataFrame, reviews: DataFrame) -> DataFrame:
    """All alert writes of a decoded stream, judged by the store's acceptance rule."""
    writes = alert_writes(abnormal_events(decoded, keep_times=True))
    return judge_writes(writes, first_writes(writes), reviews)


def alert_store(judged: DataFrame) -> DataFrame:
    return store_from_accepted(judged.where(F.col("reason") == "stored"))


def alert_notifications(judged: DataFrame) -> DataFrame:
    """One outbox message per accepted write: the seven fields as a JSON object."""
    return (judged.where(F.col("reason") == "stored")
            .select("record_id", "eventId", "createdAt",
                    F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS])).alias("message")))


def delivery_status(judged: DataFrame) -> DataFrame:
    """The handler's answer per delivered record: OK when stored, failed otherwise."""
    result = F.when(F.col("reason").isin("stored", "undecodable"), F.lit("OK")).otherwise(F.lit("failed"))
    return judged.select("record_id", result.alias("result"), "reason")


def alerts_newest_first(store: DataFrame, limit: int | None = None) -> DataFrame:
    """Stored alerts by createdAt text descending, then eventId, with 1-based positions."""
    order = [F.col("createdAt").desc(), F.col("eventId").asc()]
    cols = ["eventId", "createdAt", "action", "errorMsg", "inspected_at"]
    if limit is not None:
        # A top-k report: each task keeps its own best k, then one merge of k rows per task.
        top = store.orderBy(*order).limit(int(limit)).select(*cols)
        return with_position(top, order).select("position", *cols)
    return with_position(store.select(*cols), order).select("position", *cols)
