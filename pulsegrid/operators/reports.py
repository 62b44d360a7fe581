"""Reports on user behaviour: sessions, and daily counts per action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.functions.time import date_of_text
from pulsegrid.operators.alerts import ALERT_MARKERS, contains_any


def first_deliveries(events: DataFrame) -> DataFrame:
    """Of the events that share an eventId, the one with the smallest record id; those without an eventId all stay."""
    named = F.coalesce(F.col("eventId") != "", F.lit(False))
    first = events.where(named).groupBy("eventId").agg(F.min("record_id").alias("record_id")).select("record_id")
    return events.where(~named).unionByName(events.where(named).join(first, "record_id", "left_semi"))


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in sessions, which end where the user does nothing for longer than the gap.

    Takes decoded events; those without a userId take no part. Events within one gap-wide
    stretch of time always share a session, so they are counted per stretch first. Only the
    stretches of a user are put in order, and their number depends on the time covered, not on
    how active the user is.
    """
    gap = gap_minutes * 60_000_000
    stretch = F.floor(F.unix_micros("arrival_time") / F.lit(max(gap, 1)))
    counted = (events.where("userId <> ''")
               .groupBy("userId", stretch.alias("stretch"), "action")
               .agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"), F.count(F.lit(1)).alias("events"),
                    F.sum(contains_any("errorMsg", ALERT_MARKERS).cast("long")).alias("alerts")))
    by_time = Window.partitionBy("userId").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    sessions = (counted.groupBy("userId", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                .withColumn("begins", F.coalesce(pause > gap, F.lit(True)).cast("int"))
                .select("userId", "stretch", F.sum("begins").over(by_time).alias("session")))
    return (counted.join(sessions, ["userId", "stretch"]).groupBy("userId", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.count_distinct("action").alias("actions"), F.sum("alerts").alias("alerts"))
            .drop("session"))


def daily_behavior(events: DataFrame, error_message: str = "[error]") -> DataFrame:
    """Distinct events, users and failed events per day and action, and per day with a null action.

    The day is the date written in createdAt; texts that are no valid time share a null day.
    """
    rows = events.select(date_of_text(F.col("createdAt")).alias("event_date"), "action", "eventId",
                         F.when(F.col("userId") != "", F.col("userId")).alias("user"),
                         F.when(F.col("errorMsg") == error_message, F.col("eventId")).alias("failed"))
    days = F.col("event_date")
    return (rows.groupingSets([[days, F.col("action")], [days]], days, F.col("action"))
            .agg(F.count_distinct("eventId").alias("events"), F.count_distinct("user").alias("users"),
                 F.count_distinct("failed").alias("error_events")))
