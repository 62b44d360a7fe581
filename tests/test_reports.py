import datetime as dt
from collections import defaultdict

from pulsegrid.operators import alerts as A
from pulsegrid.operators import reports as R
from pulsegrid.plans import queries, streams

EVENTS = "record_id long, eventId string, userId string, action string, errorMsg string, arrival_time timestamp"
START = dt.datetime(2026, 3, 2)


def test_user_sessions_equal_a_walk_over_each_users_events(spark, odd_dir):
    rows = sorted(queries.decoded_events(spark, odd_dir).collect(), key=lambda r: r.record_id)
    seen, of_user = set(), defaultdict(list)
    for r in rows:
        if r.eventId and r.eventId in seen:
            continue
        seen.add(r.eventId)
        if r.userId:
            of_user[r.userId].append(r)
    expected = []
    for user, events in of_user.items():
        events.sort(key=lambda r: r.arrival_time)
        sessions = [[events[0]]]
        for before, r in zip(events, events[1:], strict=False):
            if r.arrival_time - before.arrival_time > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(r)
        expected += [(user, s[0].arrival_time, s[-1].arrival_time, len(s), len({r.action for r in s} - {None}),
                      sum(any(m in (r.errorMsg or "") for m in A.ALERT_MARKERS) for r in s)) for s in sessions]
    assert sorted(map(tuple, queries.user_session_job(spark, odd_dir).collect())) == sorted(expected)


def test_a_session_ends_only_after_more_than_the_gap(spark):
    def event(n, micros):
        return (n, None, "u", None, None, START + dt.timedelta(minutes=30 * n, microseconds=micros))

    def sessions(*events):
        return sorted(r.events for r in R.user_sessions(spark.createDataFrame(events, EVENTS)).collect())

    assert sessions(event(0, 0), event(1, 0), event(2, 0)) == [3]
    assert sessions(event(0, 0), event(1, 1), event(2, 1)) == [1, 2]
    assert R.user_sessions(spark.createDataFrame([], EVENTS)).collect() == []


def test_daily_report_counts_the_loaded_table(spark, odd_dir, scratch):
    report = [streams.daily_behavior_report_job(spark, odd_dir, scratch) for _ in range(2)]
    found = {(r.event_date, r.action): (r.events, r.users, r.error_events) for r in report[1].collect()}
    assert len(found) == report[1].count() == report[0].count()
    sets = defaultdict(lambda: (set(), set(), set()))
    for r in streams.archive_to_warehouse_stream(spark, odd_dir).collect():
        try:
            day = dt.datetime.fromisoformat(r.createdAt).date() if len(r.createdAt) >= 19 and r.createdAt[10] == " " else None
        except ValueError:
            day = None
        for key in ((day, r.action), (day, None)):
            events, users, failed = sets[key]
            events.add(r.eventId)
            users.update({r.userId} - {""})
            failed.update({r.eventId} if r.errorMsg == "[error]" else ())
    assert found == {k: tuple(map(len, v)) for k, v in sets.items()}
