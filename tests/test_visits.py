import datetime as dt
import os
from collections import defaultdict

import pytest

from tally.streaming.visits import EVENT_SCHEMA, event_stream, read_sessions, start_sessions

T0 = dt.datetime(2024, 3, 31)  # clocks change on this day in many zones
GAP = dt.timedelta(hours=4)
TICK = dt.timedelta(microseconds=1)


def made_up_events():
    """Made-up events of five users: gaps of exactly four hours, one longer by a microsecond, and repeats."""
    rows = [(i, T0 + dt.timedelta(minutes=37 * i), i * i % 5) for i in range(120)]
    t = T0 + dt.timedelta(hours=1)
    for n, step in enumerate([dt.timedelta(0), GAP, GAP + TICK, GAP, dt.timedelta(0)]):
        t += step
        rows.append((1000 + n, t, 77))
    rows += rows[::7]  # rows that repeat exactly
    rows.append((1000, T0 + dt.timedelta(hours=2), 77))  # an id used again at another time
    return sorted(rows, key=lambda r: (r[1], r[0]))


def brute_force(rows):
    users = defaultdict(list)
    for event_id, ts, user in rows:
        users[user].append((ts, event_id))
    found = []
    for user, events in users.items():
        session = []
        for ts, event_id in sorted(events):
            if session and ts - session[-1][0] > GAP:
                found.append((user, session[0][0], session[-1][0], len({i for _, i in session})))
                session = []
            session.append((ts, event_id))
        found.append((user, session[0][0], session[-1][0], len({i for _, i in session})))
    return sorted(found)


def deliver(spark, inbox, rows):
    table = spark.createDataFrame([(*r, None, None, None) for r in rows], EVENT_SCHEMA)
    table.coalesce(1).write.mode("append").parquet(inbox)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("cuts", [[], [30, 31, 90], [10, 60]])
def test_sessions_are_the_same_for_any_batching_and_restarts(spark, out, cuts):
    rows = made_up_events()
    inbox, target, ckpt = (os.path.join(out, p) for p in ("inbox", "table", "ckpt"))
    for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        deliver(spark, inbox, rows[lo:hi])
        if i % 2 == 0:  # stop and start again after some deliveries, read two at once after others
            run(start_sessions(event_stream(spark, inbox, 1), target, ckpt))
    # rows without a user or a time belong to no session; the last of them shows that the log has ended
    deliver(spark, inbox, [(5000, None, 3), (5001, rows[-1][1] + 2 * GAP, None)])
    run(start_sessions(event_stream(spark, inbox, 1), target, ckpt))
    assert sorted(map(tuple, read_sessions(spark, target).collect())) == brute_force(rows)


def test_open_sessions_are_not_written(spark, out):
    inbox, target, ckpt = (os.path.join(out, p) for p in ("inbox", "table", "ckpt"))
    deliver(spark, inbox, [(1, T0, 1), (2, T0 + GAP * 2, 2)])
    run(start_sessions(event_stream(spark, inbox), target, ckpt))
    assert [tuple(r) for r in read_sessions(spark, target).collect()] == [(1, T0, T0, 1)]
