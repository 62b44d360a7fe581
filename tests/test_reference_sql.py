import pytest

from pulsegrid.plans import queries as Q
from pulsegrid.plans import streams as S
from tests.sqlcheck import duck, rows_of_duck, rows_of_spark

CASES = [
    ("hits_by_path", Q.hits_by_path, Q.REQUESTS_PER_PATH_SQL),
    ("route_event_posts", Q.route_event_posts, Q.EVENT_POSTS_SQL),
    ("time_step", Q.time_step, Q.RECORD_MINUTE_STEPS_SQL),
    ("abnormal_events", Q.abnormal_events, Q.ALERT_EVENTS_SQL),
    ("warning_events", Q.warning_events, Q.MISSPELT_WARNING_EVENTS_SQL),
    ("warning_bursts", Q.warning_bursts, Q.WARNING_BURSTS_SQL),
    ("ticker_tumbling_avg", Q.ticker_tumbling_avg, Q.TICK_MINUTE_AVERAGES_SQL),
    ("ticker_stream_decode", Q.ticker_stream_decode, Q.TICKS_IN_MILLISECONDS_SQL),
    ("claims_left_join", Q.claims_left_join, Q.CLAIMS_WITH_POLICYHOLDERS_SQL),
    ("fill_categoricals", Q.fill_categoricals, Q.FILLED_CATEGORICALS_SQL),
    ("ordinal_encode", Q.ordinal_encode, Q.ORDINAL_CODES_SQL),
    ("one_hot_encode", Q.one_hot_encode, Q.ONE_HOT_LEVELS_SQL),
    ("alert_upsert", Q.alert_upsert, Q.ALERT_STORE_SQL),
    ("delivery_status", Q.delivery_status, Q.ALERT_DELIVERY_STATUS_SQL),
    ("alerts_newest_first", Q.alerts_newest_first, Q.ALERTS_BY_CREATED_AT_DESC_SQL),
    ("warning_bursts_by_event_minute", Q.warning_bursts_by_event_minute, Q.WARNING_BURSTS_BY_EVENT_MINUTE_SQL),
    ("decode_alerts", Q.decode_alerts, Q.DECODED_ALERT_RECORDS_SQL),
    ("normalize_events", Q.normalize_events, Q.EVENT_BODIES_SHAPED_SQL),
    ("rejected_event_bodies", Q.rejected_event_bodies, Q.EVENT_BODIES_REJECTED_SQL),
    ("event_stream_decode", Q.event_stream_decode, Q.EVENT_RECORDS_DECODED_SQL),
    ("event_publish", Q.event_publish, Q.PUBLISHED_EVENT_RECORDS_SQL),
    ("alert_notifications", Q.alert_notifications, Q.ALERT_MESSAGES_SQL),
    ("alert_stream_job", S.alert_stream_job, Q.ALERT_STORE_SQL),
    ("event_archive_job", S.event_archive_job, Q.ARCHIVED_PAYLOADS_SQL),
    ("hit_counter_job", S.hit_counter_job, Q.REQUESTS_PER_PATH_SQL),
    ("event_ingest_job", S.event_ingest_job, Q.PUBLISHED_EVENT_RECORDS_SQL),
    ("warning_burst_job", S.warning_burst_job, Q.WARNING_BURSTS_SQL),
    ("ticker_window_job", S.ticker_window_job, Q.TICK_MINUTE_WINDOWS_SQL),
    ("watermark_late_data", Q.watermark_late_data, Q.LATE_TICKS_SQL),
    ("select_features", Q.select_features, Q.MODEL_FEATURE_LIST_SQL),
]
TABLES = ["event_records", "http_requests", "ticks", "claims", "policyholders", "archive_lines", "alert_reviews"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, query, sql):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    con = duck(base, TABLES)
    assert rows_of_spark(df, df.columns) == rows_of_duck(con, sql, df.columns)


@pytest.mark.parametrize("name,query,sql", [c for c in CASES if c[0] in (
    "time_step", "ticker_tumbling_avg", "warning_bursts_by_event_minute", "normalize_events", "event_archive_job")],
    ids=lambda c: c if isinstance(c, str) else None)
def test_results_ignore_session_time_zone(spark, data_root, name, query, sql):
    base = f"{data_root}/odd"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = query(spark, base)
        got = rows_of_spark(df, df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == rows_of_duck(duck(base, TABLES), sql, df.columns)
