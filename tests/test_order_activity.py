import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest

from tally.operators.ranges import distinct_in_ranges, summarise_days
from tally.plans import order_activity

D = dt.date


def test_any_range_is_answered_from_appended_summaries(spark, out):
    # Made-up visits: a steady customer, one-off customers, rows without a customer, a month without any.
    visits = [(dt.datetime(2023, 1, 1) + dt.timedelta(hours=7 * i), i % 90 if i % 5 else 1) for i in range(400)]
    visits += [(dt.datetime(2023, 7, 31, 23, 59), None), (dt.datetime(2023, 8, 1), 500)]
    for part in (visits[:150], visits[140:]):  # a date in both parts, and rows that come again
        rows = spark.createDataFrame(part, "at timestamp_ntz, who bigint")
        summarise_days(rows, "at", "who").write.mode("append").parquet(out + "/days")
    asked = [
        (D(2023, 1, 1), D(2023, 1, 31)), (D(2023, 1, 5), D(2023, 1, 5)), (D(2023, 1, 5), D(2023, 3, 2)),
        (D(2023, 1, 31), D(2023, 2, 28)), (D(2023, 1, 2), D(2023, 1, 31)), (D(2022, 1, 1), D(2024, 1, 1)),
        (D(2023, 7, 1), D(2023, 7, 31)), (D(2023, 2, 1), D(2023, 1, 1)), (D(2023, 2, 27), D(2023, 3, 1)),
    ]
    ranges = spark.createDataFrame(asked + asked[:2], "first_day date, last_day date")
    found = {(r[0], r[1]): r[2] for r in distinct_in_ranges(spark.read.parquet(out + "/days"), ranges).collect()}
    want = {(a, b): len({who for at, who in visits if who is not None and a <= at.date() <= b}) for a, b in asked}
    assert found == want  # groups this small are counted exactly


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers_stay_within_the_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    active = defaultdict(set)
    for day, customer in spark.read.parquet(f"{data_dir}/shop_orders.parquet").select("order_date", "customer_id").collect():
        if customer is not None:
            active[day.date().replace(day=1)].add(customer)
    want = {}
    for first in active:
        for last in active:
            if first <= last:
                want[first, last] = len(set().union(*(active[m] for m in active if first <= m <= last)))
    found = {(r.from_month, r.to_month): r.customers_est for r in order_activity.active_customers_by_range(spark, data_dir).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[key] - n) <= max(2, 0.05 * n) for key, n in want.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_matrix_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_orders AS SELECT * FROM read_parquet('{data_dir}/shop_orders.parquet')")
    want = con.execute(order_activity.ORDER_STATUS_MATRIX_SQL)
    names = [c[0] for c in want.description]
    found = order_activity.order_status_matrix(spark, data_dir)
    assert found.columns == names
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want.fetchall(), key=repr)


def test_status_matrix_keeps_its_columns(spark, out):
    schema = "order_id bigint, order_date timestamp_ntz, customer_id bigint, order_status string, loaded_at timestamp_ntz"
    at = dt.datetime(2022, 5, 4)
    spark.createDataFrame([(1, at, 1, " closed", at), (2, at, 1, None, at)], schema).write.parquet(out + "/shop_orders.parquet")
    row = order_activity.order_status_matrix(spark, out).first().asDict()
    assert row == {"month": D(2022, 5, 1), **{s.lower(): int(s == "CLOSED") for s in order_activity.STATUSES}, "other": 1, "total": 2}
