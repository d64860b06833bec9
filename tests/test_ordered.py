import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.operators.ordered import keys_fit_tasks, with_next, with_previous
from tally.plans.order_history import status_periods

T0 = dt.datetime(2022, 1, 1)


def window_previous(df, key, order, carry):
    w = Window.partitionBy(key).orderBy(order, *carry)
    return df.select(
        key, order, *carry,
        F.lag(order).over(w).alias(f"previous_{order}"),
        *[F.lag(c).over(w).alias(f"previous_{c}") for c in carry],
    )


def same_rows(got, want):
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_previous_rows_match_a_window_lag(spark, reuse):
    # Made-up arrivals: a few neighbouring large ids, NULL statuses, ties broken by status.
    rows = [(2**53 + k % 5, T0 + dt.timedelta(hours=(k * 7) % 500), [None, "A", "B"][k % 3], 2**60 + k) for k in range(300)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, s string, n long").distinct()
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        same_rows(with_previous(df, "k", "t", ["s", "n"]), window_previous(df, "k", "t", ["s", "n"]))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_hot_key_is_split_by_period(spark):
    # One made-up order holds half of the rows, over many days.
    hot = [(1, T0 + dt.timedelta(minutes=10 * i), "S") for i in range(4000)]
    cold = [(k, T0 + dt.timedelta(seconds=k), "C") for k in range(2, 4002)]
    df = spark.createDataFrame(hot + cold, "k long, t timestamp_ntz, s string")
    got = with_previous(df, "k", "t", ["s"])
    same_rows(got, window_previous(df, "k", "t", ["s"]))
    assert got.where("k = 1 AND previous_t IS NULL").count() == 1


def test_rows_without_a_key_have_no_previous_row(spark):
    df = spark.createDataFrame([(None, T0), (None, T0 + dt.timedelta(hours=1))], "k long, t timestamp_ntz")
    assert [r.previous_t for r in with_previous(df, "k", "t").collect()] == [None, None]


@pytest.mark.parametrize("whole", [False, True])
def test_neighbours_of_odd_keys_and_times(spark, whole):
    # Made-up arrivals: ties, a row without a time, rows without a key and a key with one row.
    rows = [(1, None, "A"), (1, T0, "A"), (1, T0, "B"), (1, T0 + dt.timedelta(days=9), None), (2, T0, "A"), (None, T0, "A"), (None, T0, "B")]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, s string")
    found = {(r.k, r.t, r.s): (r.next_t, r.next_s) for r in with_next(df, "k", "t", ["s"], whole_keys=whole).collect()}
    ends = dict.fromkeys(rows, (None, None))
    assert found == ends | {rows[1]: rows[2][1:], rows[2]: rows[3][1:]}
    found = {(r.k, r.t, r.s): (r.previous_t, r.previous_s) for r in with_previous(df, "k", "t", ["s"], whole_keys=whole).collect()}
    assert found == ends | {rows[1]: rows[0][1:], rows[2]: rows[1][1:], rows[3]: rows[2][1:]}


def shuffled_by(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.partition("hashpartitioning")[2] for line in plan.splitlines() if "Exchange" in line]


def test_status_periods_move_the_log_once_unless_an_order_fills_a_task(spark):
    # Made-up logs; in the second, one order holds a fifth of the rows.
    arrival = ["timestamp_ntz'2022-01-01' + make_dt_interval(0, 0, id) AS loaded_at", "string(id % 7 DIV 3) AS order_status"]
    log = spark.range(80_000).selectExpr("id % 30000 AS order_id", *arrival)
    hot = log.unionByName(spark.range(20_000).selectExpr("-1L AS order_id", *arrival))
    assert keys_fit_tasks(log, "order_id") and keys_fit_tasks(log.limit(0), "order_id") and not keys_fit_tasks(hot, "order_id")
    (only,) = shuffled_by(status_periods(log))
    assert only.startswith("(order_id") and only.count("#") == 1
    several = shuffled_by(status_periods(hot))
    assert len(several) == 5 and all(keys.count("#") > 1 for keys in several)
    same_rows(status_periods(hot).where("order_id >= 0"), status_periods(log))
