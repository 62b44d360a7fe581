"""Query plans over a folder of input tables, one function per query.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<table>.parquet`` and returns the result as a DataFrame. Jobs that
write tables put them in a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import alerts as A
from pulsegrid.operators import features as Fe
from pulsegrid.operators import ingest as I
from pulsegrid.operators import model as M
from pulsegrid.operators import reports as R
from pulsegrid.operators import warehouse as W
from pulsegrid.operators import windows as Wn
from pulsegrid.plans import fraud
from pulsegrid.session import run_dir
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming import alerts as alert_tables
from pulsegrid.streaming import warehouse as file_loads
from pulsegrid.streaming.common import write_and_read


# ---------------------------------------------------------------- alerts

def decoded_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stream record decoded into the seven event fields."""
    return A.decode_event_records(read_table(spark, base_dir, "event_records"))


def event_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events with their record id, arrival and processing times (batch form)."""
    return decoded_events(spark, base_dir)


def alert_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events that may carry an alert marker (the rest is skipped unparsed)."""
    return A.decode_event_records(read_table(spark, base_dir, "event_records"), must_contain=A.ALERT_MARKERS)


def abnormal_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert events: errorMsg holds [PANIC], [panic], [ERROR] or [error]."""
    return A.abnormal_events(alert_candidates(spark, base_dir))


def warning_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose errorMsg holds the misspelt warning marker between spaces."""
    records = read_table(spark, base_dir, "event_records")
    return A.warning_events(A.decode_event_records(records, must_contain=A.WARNING_MARKERS))


def decode_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered record as the alert handler decodes it, with a decodable flag."""
    return A.decode_alerts(read_table(spark, base_dir, "event_records"))


def judged_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert write with the store's verdict (stored, inspected or empty_key)."""
    return A.judged_alert_writes(alert_candidates(spark, base_dir), read_table(spark, base_dir, "alert_reviews"))


def alert_store_run(spark: SparkSession, base_dir: str, out: str | None = None, batch_id: int = 0) -> str:
    """Upsert the alert writes of the tables into the alert store tables under ``out``.

    Writes the accepted writes, first writes, outbox and statuses as batch
    ``batch_id``; a later run with a higher batch id updates the same store.
    Returns ``out``.
    """
    out = out or run_dir(spark, "alert-store")
    writes = A.alert_writes(A.abnormal_events(alert_candidates(spark, base_dir), keep_times=True))
    alert_tables.handle_alert_batch(writes, batch_id, read_table(spark, base_dir, "alert_reviews"), out)
    return out


def alert_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert store: latest accepted write per (eventId, createdAt), with its freeze time."""
    return alert_tables.current_store(spark, alert_store_run(spark, base_dir), read_table(spark, base_dir, "alert_reviews"))


def alert_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox: one JSON message per accepted alert write, appended to the outbox table."""
    return alert_tables.notifications(spark, alert_store_run(spark, base_dir))


def delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The handler's answer per delivered alert record (OK or failed, with the reason), as written."""
    return alert_tables.statuses(spark, alert_store_run(spark, base_dir))


def alerts_newest_first(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Stored alerts ordered by createdAt text descending, numbered; optional top-n."""
    return A.alerts_newest_first(alert_upsert(spark, base_dir), limit)


def alert_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert store's snapshot, compacted once after half of the record ids and once at the end."""
    out, reviews = run_dir(spark, "alert-store"), read_table(spark, base_dir, "alert_reviews")
    writes = A.alert_writes(A.abnormal_events(alert_candidates(spark, base_dir), keep_times=True))
    half = writes.agg(F.floor((F.min("record_id") + F.max("record_id")) / 2)).first()[0] or 0
    for batch_id, part in enumerate([writes.where(F.col("record_id") <= half), writes.where(F.col("record_id") > half)]):
        alert_tables.handle_alert_batch(part, batch_id, reviews, out)
        alert_tables.compact_store(spark, out, reviews, exclusive=True)
    return alert_tables.store_snapshot(spark, out)


def user_session_job(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's sessions, written as a table. Events are decoded once and kept for the later steps."""
    events = decoded_events(spark, base_dir).select("record_id", "eventId", "userId", "action", "errorMsg", "arrival_time")
    first = R.first_deliveries(write_and_read(events, run_dir(spark, "session-events")))
    return write_and_read(R.user_sessions(first, gap_minutes), run_dir(spark, "user-sessions"))


# ---------------------------------------------------------------- ingest

def hits_by_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per exact path, counted before routing."""
    return I.hits_by_path(read_table(spark, base_dir, "http_requests"))


def route_event_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that carry an event body: POST to exactly /event."""
    return I.route_event_posts(read_table(spark, base_dir, "http_requests"))


def normalize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed bodies shaped into events stamped with the UTC receive time."""
    return I.normalize_events(route_event_posts(spark, base_dir))


def rejected_event_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed requests whose body is null, not JSON, or the JSON null, written to a quarantine table."""
    return write_and_read(I.rejected_event_bodies(route_event_posts(spark, base_dir)), run_dir(spark, "quarantine"))


def event_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream records (key eventId, JSON value) appended to the event stream table."""
    return write_and_read(I.event_publish(normalize_events(spark, base_dir)), run_dir(spark, "event-stream"))


# ---------------------------------------------------------------- warehouse

def archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw archive lines table."""
    return read_table(spark, base_dir, "archive_lines")


def repair_invalid_utf8(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive lines as text, each stray byte replaced by '?'."""
    return W.repair_invalid_utf8(archive_lines(spark, base_dir))


def split_concatenated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per JSON object of each cleanly splitting archive line."""
    return W.split_concatenated_records(repair_invalid_utf8(spark, base_dir))


def json_load_ignorecase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive objects mapped to the warehouse columns by case-blind keys."""
    return W.json_load_ignorecase(split_concatenated_records(spark, base_dir))


def trim_blanks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded values without trailing blanks."""
    return W.trim_blanks(json_load_ignorecase(spark, base_dir))


def truncate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded values cut to the warehouse widths in UTF-8 bytes."""
    return W.truncate_columns(trim_blanks(spark, base_dir))


def json_gzip_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole cleansing load of the archive, one row per object."""
    return W.json_gzip_load(archive_lines(spark, base_dir))


def warehouse_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the load (unsplittable lines, objects missing a required value), as written."""
    return write_and_read(W.warehouse_load_rejects(archive_lines(spark, base_dir)), run_dir(spark, "load-quarantine"))


def _event_table(spark: SparkSession, name: str) -> tuple[str, str]:
    location = run_dir(spark, name)
    table = name + "_" + location.rsplit("-", 1)[-1]
    return table, location


def ods_table_write(spark: SparkSession, base_dir: str, buckets: int = 8) -> DataFrame:
    """Create the event table, then one load of the archive with the rejects option."""
    lines = archive_lines(spark, base_dir)
    table, location = _event_table(spark, "ods_events")
    W.create_event_table(spark, table, location, buckets)
    W.load_archive(spark, table, lines, location + "_rejects")
    return spark.table(table)


def warehouse_load_job(spark: SparkSession, base_dir: str, buckets: int = 8) -> DataFrame:
    """Create the table, add ext, load the archive with cleansing and quarantine."""
    lines = archive_lines(spark, base_dir)
    table, location = _event_table(spark, "warehouse_events")
    W.create_event_table(spark, table, location, buckets)
    W.add_ext_column(spark, table)
    W.load_archive(spark, table, lines, location + "_rejects")
    return spark.table(table)


def warehouse_reload_idempotent(spark: SparkSession, base_dir: str, first: str = "raw/2026/03/02/") -> DataFrame:
    """Load the files below ``first``, then all files, then all again; returns the manifest, which has each file once."""
    out, lines = run_dir(spark, "warehouse-files"), archive_lines(spark, base_dir)
    for offered in (lines.where(F.col("file_key").startswith(first)), lines, lines):
        file_loads.load_new_files(offered, out)
    return file_loads.manifest(spark, out).drop("load_id")


def error_count_by_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse report: events per action whose errorMsg is exactly [error]."""
    return W.error_count_by_action(warehouse_load_job(spark, base_dir))


# ---------------------------------------------------------------- windows

def time_step(spark: SparkSession, base_dir: str, step_seconds: int = 60) -> DataFrame:
    """Arrival and processing times floored to a multiple of the step."""
    return Wn.time_step_records(read_table(spark, base_dir, "event_records"), step_seconds)


def warning_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning counts per action, processing minute and arrival minute, at least ten."""
    return Wn.warning_bursts(warning_events(spark, base_dir))


def warning_bursts_by_event_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning bursts also keyed by the minute of the event's createdAt."""
    return Wn.warning_bursts_by_event_minute(warning_events(spark, base_dir))


def ticker_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks with event times cut to milliseconds (batch form)."""
    return Wn.ticker_stream_decode(read_table(spark, base_dir, "ticks"))


def ticker_tumbling_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price per ticker and one-minute event-time window, stamped with its end."""
    return Wn.ticker_tumbling_avg(ticker_stream_decode(spark, base_dir))


def watermark_late_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks behind a 5-second watermark, marked late_counted or dropped."""
    return Wn.watermark_late_data(ticker_stream_decode(spark, base_dir))


# ---------------------------------------------------------------- features

def claims_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims with their policyholder columns; unmatched claims kept."""
    claims, policyholders = fraud.read_extracts(spark, base_dir)
    return Fe.claims_left_join(claims, policyholders)


def fill_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined claims with NULL categories filled as na (key and category columns)."""
    filled = Fe.fill_categoricals(claims_left_join(spark, base_dir))
    return filled.select("claim_id", "policy_id", *Fe.ONE_HOT_COLUMNS)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted one-hot features: source column, feature name, levels and row count."""
    return Fe.one_hot_fit(Fe.fill_categoricals(claims_left_join(spark, base_dir)))


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three ordinal columns mapped to numbers."""
    return Fe.ordinal_encode(claims_left_join(spark, base_dir)) \
        .select("claim_id", "policy_id", *Fe.ORDINAL_MAPS)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's feature list in training order."""
    fitted = Fe.one_hot_fit(Fe.fill_categoricals(claims_left_join(spark, base_dir)))
    names = Fe.feature_list(Fe.OneHotLevels.collect(fitted))
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(names)], "position int, feature string")


def train_val_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, validation or test per distinct claim id (seeded hash)."""
    return Fe.train_val_test_split(claims_left_join(spark, base_dir))


def dataset_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the four CSV data sets; one summary row per data set."""
    data = fraud.prepare(*fraud.read_extracts(spark, base_dir))
    return Fe.export_datasets(data.encoded.drop("split"), data.features, run_dir(spark, "datasets"))


def fraud_training_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepares, encodes, splits and exports the model data; saves levels and features."""
    claims, policyholders = fraud.read_extracts(spark, base_dir)
    return fraud.training_data_job(spark, claims, policyholders, run_dir(spark, "fraud-data"))


# ---------------------------------------------------------------- model

def cv_select_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated AUC per boosting round and the chosen round, at the chosen leaf size."""
    data = fraud.prepare(*fraud.read_extracts(spark, base_dir))
    _, cv, _ = M.cv_select_leaves(data.split("train"), data.features)
    data.release()
    return cv


def train_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training report of the saved model (the model is trained on first use)."""
    tm = fraud.trained_model(spark, base_dir)
    tm.data.release()
    schema = "rounds int, max_depth int, learning_rate double, train_auc double, validation_auc double"
    return spark.read.schema(schema).json(tm.report_dir)


def score_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability and predicted label per encoded claim row."""
    tm = fraud.trained_model(spark, base_dir)
    return tm.model.score(tm.data.encoded).select("claim_id", "fraud_probability", "predicted_label")


def prediction_preview(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """Prediction beside the true label for the first test rows."""
    tm = fraud.trained_model(spark, base_dir)
    test = tm.model.score(tm.data.split("test"))
    return (test.orderBy("claim_id", "fraud_probability").limit(rows)
            .select("claim_id", F.col("fraud_probability").alias("prediction"),
                    F.col("fraud").cast("int").alias("label")))


def fraud_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per split and the gate result; a passing model is registered."""
    return fraud.model_job(spark, base_dir)


def fraud_model_tuning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated AUC of each setting tried, and the test AUC of the chosen one."""
    return fraud.tuning_job(spark, base_dir)


def fraud_bias_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """DPPL of the model's predictions on training rows against the baseline."""
    return fraud.bias_check_job(spark, base_dir, read_table(spark, base_dir, "check_baselines"))


def fraud_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact contribution of each feature to the log-odds of every scored claim."""
    return fraud.attribution_job(spark, base_dir)


def fraud_explainability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute Shapley attribution per feature of the trained model."""
    importance, _ = fraud.explainability_job(spark, base_dir, read_table(spark, base_dir, "check_baselines"))
    return importance


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the same tables (registered as views under their names) that
# states what some queries return; tests run it in DuckDB and compare.

REQUESTS_PER_PATH_SQL = "SELECT path, count(*) AS hits FROM http_requests GROUP BY path"

EVENT_POSTS_SQL = """
SELECT request_id, received_at, body FROM http_requests
WHERE http_method = 'POST' AND path = '/event'
"""

RECORD_MINUTE_STEPS_SQL = """
SELECT record_id, date_trunc('minute', arrival_time) AS arrival_step, date_trunc('minute', row_time) AS row_step
FROM event_records
"""

_DECODED_EVENTS = """
WITH decoded AS (
  SELECT record_id, payload ->> '$.action' AS action, payload ->> '$.errorMsg' AS errorMsg,
         payload ->> '$.eventId' AS eventId, payload ->> '$.userId' AS userId,
         payload ->> '$.objectId' AS objectId, payload ->> '$.bizId' AS bizId,
         payload ->> '$.createdAt' AS createdAt, arrival_time, row_time
  FROM event_records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
"""

ALERT_EVENTS_SQL = _DECODED_EVENTS + """
SELECT record_id, eventId, action, userId, objectId, bizId, errorMsg, createdAt FROM decoded
WHERE contains(errorMsg, '[PANIC]') OR contains(errorMsg, '[panic]')
   OR contains(errorMsg, '[ERROR]') OR contains(errorMsg, '[error]')
"""

MISSPELT_WARNING_EVENTS_SQL = _DECODED_EVENTS + """
SELECT record_id, action, errorMsg, createdAt, arrival_time, row_time FROM decoded
WHERE contains(errorMsg, ' WARNNING ') OR contains(errorMsg, ' warnning ')
"""

WARNING_BURSTS_SQL = _DECODED_EVENTS + """
SELECT action, date_trunc('minute', row_time) AS row_minute, date_trunc('minute', arrival_time) AS arrival_minute,
       count(*) AS action_warn_count
FROM decoded
WHERE contains(errorMsg, ' WARNNING ') OR contains(errorMsg, ' warnning ')
GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""

TICK_MINUTE_AVERAGES_SQL = """
SELECT ticker, avg(price) AS price, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS event_time
FROM ticks WHERE event_time IS NOT NULL GROUP BY ticker, date_trunc('minute', event_time)
"""

TICKS_IN_MILLISECONDS_SQL = """
SELECT ticker, price, date_trunc('millisecond', event_time) AS event_time, arrival_time
FROM ticks WHERE event_time IS NOT NULL
"""

CLAIMS_WITH_POLICYHOLDERS_SQL = """
SELECT c.*, p.customer_age, p.months_as_customer, p.num_claims_past_year, p.num_insurers_past_5_years,
       p.policy_state, p.policy_deductable, p.policy_annual_premium, p.policy_liability, p.customer_zip,
       p.customer_gender, p.customer_education, p.auto_year
FROM claims c LEFT JOIN policyholders p ON c.policy_id = p.policy_id
"""

FILLED_CATEGORICALS_SQL = """
SELECT c.claim_id, c.policy_id, coalesce(c.incident_type, 'na') AS incident_type,
       coalesce(c.collision_type, 'na') AS collision_type, coalesce(c.incident_severity, 'na') AS incident_severity,
       coalesce(c.authorities_contacted, 'na') AS authorities_contacted,
       coalesce(p.policy_state, 'na') AS policy_state, coalesce(p.customer_gender, 'na') AS customer_gender
FROM claims c LEFT JOIN policyholders p ON c.policy_id = p.policy_id
"""

ORDINAL_CODES_SQL = """
SELECT c.claim_id, c.policy_id,
  CAST(CASE c.police_report_available WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS DOUBLE) AS police_report_available,
  CAST(CASE p.policy_liability WHEN '15/30' THEN 0 WHEN '25/50' THEN 1 WHEN '30/60' THEN 2
       WHEN '100/200' THEN 3 END AS DOUBLE) AS policy_liability,
  CAST(CASE p.customer_education WHEN 'Below High School' THEN 0 WHEN 'High School' THEN 1
       WHEN 'Associate' THEN 2 WHEN 'Bachelor' THEN 3 WHEN 'Advanced Degree' THEN 4 END AS DOUBLE)
       AS customer_education
FROM claims c LEFT JOIN policyholders p ON c.policy_id = p.policy_id
"""

ONE_HOT_LEVELS_SQL = """
WITH f AS (""" + FILLED_CATEGORICALS_SQL + """),
v AS (
  SELECT 'incident_type' AS source_column, incident_type AS value FROM f UNION ALL
  SELECT 'collision_type', collision_type FROM f UNION ALL
  SELECT 'incident_severity', incident_severity FROM f UNION ALL
  SELECT 'authorities_contacted', authorities_contacted FROM f UNION ALL
  SELECT 'policy_state', policy_state FROM f UNION ALL
  SELECT 'customer_gender', customer_gender FROM f)
SELECT source_column, lower(source_column || '_' || value) AS feature, list_sort(list(DISTINCT value)) AS levels,
       count(*) AS ones
FROM v GROUP BY 1, 2
"""

_JUDGED_ALERT_WRITES = _DECODED_EVENTS + """
, writes AS (
  SELECT record_id, coalesce(eventId, '') AS eventId, coalesce(action, '') AS action,
         coalesce(userId, '') AS userId, coalesce(objectId, '') AS objectId, coalesce(bizId, '') AS bizId,
         coalesce(errorMsg, '') AS errorMsg, coalesce(createdAt, '') AS createdAt, row_time
  FROM decoded
  WHERE contains(errorMsg, '[PANIC]') OR contains(errorMsg, '[panic]')
     OR contains(errorMsg, '[ERROR]') OR contains(errorMsg, '[error]')),
firsts AS (
  SELECT eventId, createdAt, arg_min(row_time, record_id) AS first_row_time
  FROM writes WHERE eventId <> '' AND createdAt <> '' GROUP BY 1, 2),
frozen AS (
  SELECT f.eventId, f.createdAt, min(r.inspected_at) AS frozen_at
  FROM firsts f JOIN alert_reviews r ON r.event_id = f.eventId AND r.created_at = f.createdAt
  WHERE r.inspected_at > f.first_row_time GROUP BY 1, 2),
judged AS (
  SELECT w.*, z.frozen_at,
         CASE WHEN w.eventId = '' OR w.createdAt = '' THEN 'empty_key'
              WHEN z.frozen_at IS NOT NULL AND w.row_time >= z.frozen_at THEN 'inspected'
              ELSE 'stored' END AS reason
  FROM writes w LEFT JOIN frozen z ON w.eventId = z.eventId AND w.createdAt = z.createdAt),
store AS (
  SELECT eventId, createdAt, arg_max(action, record_id) AS action, arg_max(userId, record_id) AS userId,
         arg_max(objectId, record_id) AS objectId, arg_max(bizId, record_id) AS bizId,
         arg_max(errorMsg, record_id) AS errorMsg, max(frozen_at) AS inspected_at, max(record_id) AS record_id
  FROM judged WHERE reason = 'stored' GROUP BY 1, 2)
"""

ALERT_STORE_SQL = _JUDGED_ALERT_WRITES + "SELECT * FROM store"

ALERT_DELIVERY_STATUS_SQL = _JUDGED_ALERT_WRITES + """
SELECT record_id, CASE WHEN reason = 'stored' THEN 'OK' ELSE 'failed' END AS result, reason FROM judged
"""

ALERTS_BY_CREATED_AT_DESC_SQL = _JUDGED_ALERT_WRITES + """
SELECT row_number() OVER (ORDER BY createdAt DESC, eventId ASC) AS position, eventId, createdAt, action, errorMsg,
       inspected_at
FROM store
"""

WARNING_BURSTS_BY_EVENT_MINUTE_SQL = _DECODED_EVENTS + """
SELECT action, date_trunc('minute', row_time) AS row_minute, date_trunc('minute', arrival_time) AS arrival_minute,
       CASE WHEN regexp_full_match(createdAt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
            THEN timezone('UTC', date_trunc('minute', try_strptime(substr(createdAt, 1, 19), '%Y-%m-%d %H:%M:%S')))
       END AS event_minute,
       count(*) AS action_warn_count
FROM decoded
WHERE contains(errorMsg, ' WARNNING ') OR contains(errorMsg, ' warnning ')
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10
"""

# Case-blind keys: the last string value of matching keys wins; a matching key with any
# other non-null value makes the record undecodable.
DECODED_ALERT_RECORDS_SQL = """
WITH r AS (
  SELECT record_id, payload,
         coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false) AS ok
  FROM event_records),
v AS (SELECT record_id, payload FROM r WHERE ok),
p AS (
  SELECT record_id,
         list_transform(try(json_keys(payload)), lambda k: {'k': k,
              't': try(json_type(payload, '$."' || replace(k, '"', '\\"') || '"')),
              'v': try(payload ->> ('$."' || replace(k, '"', '\\"') || '"'))}) AS pairs
  FROM v),
f AS (
  SELECT r.record_id, r.ok,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'eventid'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_eventId,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'eventid'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_eventId,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'action'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_action,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'action'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_action,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'userid'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_userId,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'userid'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_userId,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'objectid'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_objectId,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'objectid'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_objectId,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'bizid'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_bizId,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'bizid'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_bizId,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'errormsg'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_errorMsg,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'errormsg'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_errorMsg,
    list_bool_or(list_transform(list_filter(pairs, lambda x: lower(x.k) = 'createdat'), lambda x: x.t NOT IN ('VARCHAR', 'NULL'))) AS bad_createdAt,
    coalesce(list_last(list_transform(list_filter(list_filter(pairs, lambda x: lower(x.k) = 'createdat'), lambda x: x.t = 'VARCHAR'), lambda x: x.v)), '') AS v_createdAt
  FROM r LEFT JOIN p USING (record_id)),
g AS (
  SELECT *, ok AND NOT (coalesce(bad_eventId, false) OR coalesce(bad_action, false) OR coalesce(bad_userId, false)
         OR coalesce(bad_objectId, false) OR coalesce(bad_bizId, false) OR coalesce(bad_errorMsg, false) OR coalesce(bad_createdAt, false)) AS decodable
  FROM f)
SELECT record_id, decodable,
       CASE WHEN decodable THEN v_eventId END AS eventId,
       CASE WHEN decodable THEN v_action END AS action,
       CASE WHEN decodable THEN v_userId END AS userId,
       CASE WHEN decodable THEN v_objectId END AS objectId,
       CASE WHEN decodable THEN v_bizId END AS bizId,
       CASE WHEN decodable THEN v_errorMsg END AS errorMsg,
       CASE WHEN decodable THEN v_createdAt END AS createdAt
FROM g
"""

# Routed request bodies: shaped into events (falsy values blank, other non-strings as JSON
# text, createdAt from the receive time) or quarantined with the reason.
EVENT_BODIES_SHAPED_SQL = """
WITH routed AS (
  SELECT request_id, received_at, body FROM http_requests WHERE http_method = 'POST' AND path = '/event'),
checked AS (
  SELECT *, CASE WHEN body IS NULL THEN 'null_body'
                 WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
                 WHEN try(json_type(body)) = 'NULL' THEN 'null_body' END AS reason
  FROM routed)
SELECT request_id,
    CASE WHEN try(json_type(body)) <> 'OBJECT' OR try(json_type(body, '$.eventId')) IS NULL OR try(json_type(body, '$.eventId')) = 'NULL' THEN ''
         WHEN try(json_type(body, '$.eventId')) = 'BOOLEAN' AND (body ->> '$.eventId') = 'false' THEN ''
         WHEN try(json_type(body, '$.eventId')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(body ->> '$.eventId' AS DOUBLE) = 0 THEN ''
         WHEN try(json_type(body, '$.eventId')) = 'VARCHAR' THEN body ->> '$.eventId'
         ELSE CAST(body -> '$.eventId' AS VARCHAR) END AS eventId,
    CASE WHEN try(json_type(body)) <> 'OBJECT' OR try(json_type(body, '$.action')) IS NULL OR try(json_type(body, '$.action')) = 'NULL' THEN ''
         WHEN try(json_type(body, '$.action')) = 'BOOLEAN' AND (body ->> '$.action') = 'false' THEN ''
         WHEN try(json_type(body, '$.action')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(body ->> '$.action' AS DOUBLE) = 0 THEN ''
         WHEN try(json_type(body, '$.action')) = 'VARCHAR' THEN body ->> '$.action'
         ELSE CAST(body -> '$.action' AS VARCHAR) END AS action,
    CASE WHEN try(json_type(body)) <> 'OBJECT' OR try(json_type(body, '$.userId')) IS NULL OR try(json_type(body, '$.userId')) = 'NULL' THEN ''
         WHEN try(json_type(body, '$.userId')) = 'BOOLEAN' AND (body ->> '$.userId') = 'false' THEN ''
         WHEN try(json_type(body, '$.userId')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(body ->> '$.userId' AS DOUBLE) = 0 THEN ''
         WHEN try(json_type(body, '$.userId')) = 'VARCHAR' THEN body ->> '$.userId'
         ELSE CAST(body -> '$.userId' AS VARCHAR) END AS userId,
    CASE WHEN try(json_type(body)) <> 'OBJECT' OR try(json_type(body, '$.objectId')) IS NULL OR try(json_type(body, '$.objectId')) = 'NULL' THEN ''
         WHEN try(json_type(body, '$.objectId')) = 'BOOLEAN' AND (body ->> '$.objectId') = 'false' THEN ''
         WHEN try(json_type(body, '$.objectId')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(body ->> '$.objectId' AS DOUBLE) = 0 THEN ''
         WHEN try(json_type(body, '$.objectId')) = 'VARCHAR' THEN body ->> '$.objectId'
         ELSE CAST(body -> '$.objectId' AS VARCHAR) END AS objectId,
    CASE WHEN try(json_type(body)) <> 'OBJECT' OR try(json_type(body, '$.bizId')) IS NULL OR try(json_type(body, '$.bizId')) = 'NULL' THEN ''
         WHEN try(json_type(body, '$.bizId')) = 'BOOLEAN' AND (body ->> '$.bizId') = 'false' THEN ''
         WHEN try(json_type(body, '$.bizId')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(body ->> '$.bizId' AS DOUBLE) = 0 THEN ''
         WHEN try(json_type(body, '$.bizId')) = 'VARCHAR' THEN body ->> '$.bizId'
         ELSE CAST(body -> '$.bizId' AS VARCHAR) END AS bizId,
    CASE WHEN try(json_type(body)) <> 'OBJECT' OR try(json_type(body, '$.errorMsg')) IS NULL OR try(json_type(body, '$.errorMsg')) = 'NULL' THEN ''
         WHEN try(json_type(body, '$.errorMsg')) = 'BOOLEAN' AND (body ->> '$.errorMsg') = 'false' THEN ''
         WHEN try(json_type(body, '$.errorMsg')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(body ->> '$.errorMsg' AS DOUBLE) = 0 THEN ''
         WHEN try(json_type(body, '$.errorMsg')) = 'VARCHAR' THEN body ->> '$.errorMsg'
         ELSE CAST(body -> '$.errorMsg' AS VARCHAR) END AS errorMsg,
    strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS createdAt
FROM checked WHERE reason IS NULL
"""

EVENT_BODIES_REJECTED_SQL = """
WITH routed AS (
  SELECT request_id, received_at, body FROM http_requests WHERE http_method = 'POST' AND path = '/event'),
checked AS (
  SELECT *, CASE WHEN body IS NULL THEN 'null_body'
                 WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
                 WHEN try(json_type(body)) = 'NULL' THEN 'null_body' END AS reason
  FROM routed)
SELECT request_id, received_at, body, reason FROM checked WHERE reason IS NOT NULL
"""

EVENT_RECORDS_DECODED_SQL = _DECODED_EVENTS + """
SELECT record_id, eventId, action, userId, objectId, bizId, errorMsg, createdAt, arrival_time, row_time
FROM decoded
"""

PUBLISHED_EVENT_RECORDS_SQL = "WITH shaped AS (" + EVENT_BODIES_SHAPED_SQL + """)
SELECT request_id, eventId AS key,
       CAST(json_object('eventId', eventId, 'action', action, 'userId', userId, 'objectId', objectId,
                        'bizId', bizId, 'errorMsg', errorMsg, 'createdAt', createdAt) AS VARCHAR) AS value
FROM shaped WHERE eventId <> ''
"""

ARCHIVED_PAYLOADS_SQL = """
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date,
       CAST(hour(timezone('UTC', arrival_time)) AS INTEGER) AS arrival_hour, payload
FROM event_records
"""

ALERT_MESSAGES_SQL = _JUDGED_ALERT_WRITES + """
SELECT record_id, eventId, createdAt,
       CAST(json_object('eventId', eventId, 'action', action, 'userId', userId, 'objectId', objectId,
                        'bizId', bizId, 'errorMsg', errorMsg, 'createdAt', createdAt) AS VARCHAR) AS message
FROM judged WHERE reason = 'stored'
"""

TICK_MINUTE_WINDOWS_SQL = """
SELECT ticker, avg(price) AS price, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS event_time,
       count(*) AS ticks
FROM ticks WHERE event_time IS NOT NULL GROUP BY ticker, date_trunc('minute', event_time)
"""

LATE_TICKS_SQL = """
WITH d AS (
  SELECT ticker, price, date_trunc('millisecond', event_time) AS event_time, arrival_time
  FROM ticks WHERE event_time IS NOT NULL),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_time, event_time, ticker, price NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM d)
SELECT ticker, price, event_time, arrival_time, watermark,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       CASE WHEN date_trunc('minute', event_time) + INTERVAL 1 MINUTE > watermark THEN 'late_counted'
            ELSE 'dropped' END AS status
FROM w WHERE event_time < watermark
"""

MODEL_FEATURE_LIST_SQL = "WITH levels AS (" + ONE_HOT_LEVELS_SQL + """),
numeric(position, feature) AS (VALUES
  (1, 'incident_hour'), (2, 'num_vehicles_involved'), (3, 'num_injuries'), (4, 'num_witnesses'),
  (5, 'police_report_available'), (6, 'vehicle_claim'), (7, 'injury_claim'), (8, 'total_claim_amount'),
  (9, 'customer_age'), (10, 'months_as_customer'), (11, 'num_claims_past_year'),
  (12, 'num_insurers_past_5_years'), (13, 'policy_deductable'), (14, 'policy_annual_premium'),
  (15, 'policy_liability'), (16, 'customer_education'), (17, 'auto_year')),
hot AS (
  SELECT feature, CASE source_column WHEN 'incident_type' THEN 1 WHEN 'collision_type' THEN 2
                  WHEN 'incident_severity' THEN 3 WHEN 'authorities_contacted' THEN 4
                  WHEN 'policy_state' THEN 5 WHEN 'customer_gender' THEN 6 END AS source_rank
  FROM levels WHERE feature <> 'customer_gender_unkown')
SELECT CAST(position AS INTEGER) AS position, feature FROM numeric
UNION ALL
SELECT CAST(17 + row_number() OVER (ORDER BY source_rank, feature) AS INTEGER), feature FROM hot
"""
