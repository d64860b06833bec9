import datetime as dt
import os

import pytest

from tally.streaming.order_log import ORDER_LOG_SCHEMA, order_log_stream
from tally.streaming.watch import (
    PROFILE_ARRIVAL_SCHEMA,
    profile_line_stream,
    read_profile_watch,
    start_profile_watch,
)

T0 = dt.datetime(2022, 3, 27)  # clocks change on this day in many zones
DAY = dt.timedelta(hours=24)
TICK = dt.timedelta(microseconds=1)


def made_up_feeds():
    """Made-up orders and profile lines: matches at both edges of the day, a busy customer, copies, broken lines."""
    orders = [(i, T0, 1 if i % 2 else i % 9, f"S{i % 3}", T0 + dt.timedelta(hours=3 * i)) for i in range(60)]
    orders += [(100 + n, T0, 50, None, T0 + DAY + shift) for n, shift in enumerate([-DAY - TICK, -DAY, -TICK, TICK * 0])]
    orders += [(200, T0, None, "S1", T0 + DAY)]
    orders += orders[::5]  # redelivered copies
    lines = [(i, T0 + dt.timedelta(hours=10 * i), f'{{"customer_id": {i % 4}, "city": "Oslo"}}') for i in range(18)]
    lines += [(50, T0, '{"customer_id": 50}'), (51, T0, '{"customer_id": 50'), (52, T0, '{"city": "Rome"}')]
    lines += [(53, T0, None), (54, T0, '{"customer_id": "50"}')]
    return sorted(orders, key=lambda r: (r[4], r[0])), sorted(lines, key=lambda r: (r[1], r[0]))


def brute_force(orders, lines):
    found = set()
    for order_id, _, customer, status, loaded in orders:
        for line, received, text in lines:
            named = text and text.endswith("}") and customer is not None and text.startswith(f'{{"customer_id": {customer}')
            if named and text[len(f'{{"customer_id": {customer}')] in ",}" and received <= loaded < received + DAY:
                found.add((order_id, loaded, line, customer, status, received))
    return sorted(found, key=repr)


def deliver(spark, inbox, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)


@pytest.mark.parametrize("order_cuts, line_cuts", [([20, 21], [9]), ([], [3, 12])])
def test_matches_are_the_same_whichever_feed_is_ahead(spark, out, order_cuts, line_cuts):
    orders, lines = made_up_feeds()
    inbox, news, target, ckpt = (os.path.join(out, p) for p in ("orders", "profiles", "table", "ckpt"))
    feeds = [(inbox, orders, order_cuts, ORDER_LOG_SCHEMA), (news, lines, line_cuts, PROFILE_ARRIVAL_SCHEMA)]
    for folder, _, _, schema in feeds:
        deliver(spark, folder, [], schema)
    for turn in range(3):
        for folder, rows, cuts, schema in feeds:
            bounds = [0, *cuts, len(rows)]
            if turn < len(bounds) - 1:
                deliver(spark, folder, rows[bounds[turn] : bounds[turn + 1]], schema)
        query = start_profile_watch(order_log_stream(spark, inbox, 1), profile_line_stream(spark, news, 1), target, ckpt)
        query.awaitTermination()
        assert query.exception() is None
    want = brute_force(orders, lines)
    assert len(want) > 20
    assert sorted(map(tuple, read_profile_watch(spark, target).collect()), key=repr) == want


def test_both_feeds_are_forgotten_once_they_cannot_match(spark, out):
    orders, lines = made_up_feeds()
    inbox, news = os.path.join(out, "orders"), os.path.join(out, "profiles")
    for part in range(3):
        deliver(spark, inbox, orders[part * 26 : part * 26 + 26], ORDER_LOG_SCHEMA)
        deliver(spark, news, lines[part * 8 : part * 8 + 8], PROFILE_ARRIVAL_SCHEMA)
    feeds = order_log_stream(spark, inbox, 1), profile_line_stream(spark, news, 1)
    query = start_profile_watch(*feeds, os.path.join(out, "table"), os.path.join(out, "ckpt"), spread=1)
    query.awaitTermination()
    kept = {o["operatorName"]: o["numRowsTotal"] for o in query.lastProgress["stateOperators"]}
    assert 0 < kept["symmetricHashJoin"] < 12 and kept["dedupe"] < 6


def test_a_busy_customers_records_meet_only_the_lines_of_their_time(spark, out):
    """Made-up feeds of one customer: the join's keys must part days, or all records would meet all lines."""
    orders = [(i, T0, 1, "S1", T0 + i * DAY / 2) for i in range(40)]
    lines = [(i, T0 + i * DAY, '{"customer_id": 1}') for i in range(20)]
    inbox, news, target = (os.path.join(out, p) for p in ("orders", "profiles", "table"))
    deliver(spark, inbox, orders, ORDER_LOG_SCHEMA)
    deliver(spark, news, lines, PROFILE_ARRIVAL_SCHEMA)
    query = start_profile_watch(order_log_stream(spark, inbox), profile_line_stream(spark, news), target, os.path.join(out, "ckpt"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "span" in next(line for line in plan.splitlines() if "StreamingSymmetricHashJoin" in line).split("]")[0]
    assert sorted(map(tuple, read_profile_watch(spark, target).collect()), key=repr) == brute_force(orders, lines)
