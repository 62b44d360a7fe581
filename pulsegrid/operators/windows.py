"""Time buckets and event-time windows: STEP, warning bursts and ticker averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.order import with_running_max_before
from pulsegrid.functions.time import minute_of_text, time_step, truncate_to_millis

WARN_THRESHOLD = 10


def time_step_records(records: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Arrival and processing times floored to a multiple of the step since the epoch."""
    return records.select("record_id",
                          time_step(F.col("arrival_time"), step_seconds).alias("arrival_step"),
                          time_step(F.col("row_time"), step_seconds).alias("row_step"))


def warning_burst_groups(warnings: DataFrame, extra_keys: Sequence = ()) -> DataFrame:
    """Warning counts per action, processing minute and arrival minute (bucket starts)."""
    keyed = warnings.select(
        "action", time_step(F.col("row_time"), 60).alias("row_minute"),
        time_step(F.col("arrival_time"), 60).alias("arrival_minute"), *extra_keys)
    return keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("action_warn_count"))


def warning_bursts(warnings: DataFrame, threshold: int = WARN_THRESHOLD) -> DataFrame:
    """Groups of (action, row minute, arrival minute) holding at least ``threshold`` warnings."""
    return warning_burst_groups(warnings).where(F.col("action_warn_count") >= threshold)


def warning_bursts_by_event_minute(warnings: DataFrame, threshold: int = WARN_THRESHOLD) -> DataFrame:
    """Like :func:`warning_bursts`, also keyed by the minute of the event's own createdAt."""
    groups = warning_burst_groups(warnings, [minute_of_text(F.col("createdAt")).alias("event_minute")])
    return (groups.where(F.col("action_warn_count") >= threshold)
            .select("action", "row_minute", "arrival_minute", "event_minute", "action_warn_count"))


def ticker_stream_decode(ticks: DataFrame, start_time=None) -> DataFrame:
    """Ticks placed in event time: NULL event times dropped, times cut to milliseconds."""
    if start_time is not None:
        ticks = ticks.where(F.col("arrival_time") >= F.lit(start_time).cast("timestamp"))
    return ticks.where(F.col("event_time").isNotNull()).select(
        "ticker", "price", truncate_to_millis(F.col("event_time")).alias("event_time"), "arrival_time")


def ticker_tumbling_avg(decoded: DataFrame, width: str = "1 minute", with_count: bool = False) -> DataFrame:
    """Average price per ticker and tumbling event-time window, stamped with the window end."""
    aggs = [F.avg("price").alias("price")] + ([F.count(F.lit(1)).alias("ticks")] if with_count else [])
    out = decoded.groupBy("ticker", F.window("event_time", width).alias("w")).agg(*aggs)
    return out.select("ticker", "price", F.col("w.end").alias("event_time"),
                      *(["ticks"] if with_count else []))


def watermark_late_data(decoded: DataFrame, delay_seconds: int = 5, width_seconds: int = 60) -> DataFrame:
    """Late ticks under a bounded-delay watermark, and whether each still counts.

    Ticks are taken in arrival order. The watermark a tick meets is the largest
    event time among ticks that arrived before it, minus the delay. A tick whose
    event time is behind that watermark is late; it still counts while its
    window is open (window end after the watermark) and is dropped otherwise.
    """
    order = [F.col("arrival_time"), F.col("event_time"), F.col("ticker"), F.col("price")]
    seen = with_running_max_before(decoded, order, "event_time", "_max_before")
    watermark = F.col("_max_before") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    window_end = time_step(F.col("event_time"), width_seconds) + F.expr(f"INTERVAL {int(width_seconds)} SECONDS")
    return (seen.withColumn("watermark", watermark)
            .where(F.col("event_time") < F.col("watermark"))
            .select("ticker", "price", "event_time", "arrival_time", "watermark",
                    window_end.alias("window_end"),
                    F.when(window_end > F.col("watermark"), F.lit("late_counted"))
                    .otherwise(F.lit("dropped")).alias("status")))
