import math
import os
from collections import Counter, defaultdict

import pytest

from tally.plans import marks, orders


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def column(spark, data_dir, table, *cols):
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*cols).collect()


def within_rank(values, v, p, slack=0.01):
    """v is an acceptable p-quantile of values: it occurs, and its rank is within the slack."""
    n = len(values)
    r = math.ceil(p * n)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return v in values and below <= r + slack * n and upto >= r - slack * n


def test_distinct_customers_estimate(spark, data_dir):
    est = orders.approx_distinct_customers(spark, data_dir).first()[0]
    exact = len({r[0] for r in column(spark, data_dir, "shop_orders", "customer_id") if r[0] is not None})
    assert abs(est - exact) <= 0.05 * exact


def test_name_estimates_per_sirname(spark, data_dir):
    got = {r.sirname: r.names_est for r in marks.approx_name_counts_by_sirname(spark, data_dir).collect()}
    names = defaultdict(set)
    for sirname, name in column(spark, data_dir, "exam_marks", "sirname", "name"):
        names[sirname]
        if name is not None:
            names[sirname].add(name)
    assert set(got) == set(names)
    for k, s in names.items():
        if len(s) <= 100:
            assert got[k] == len(s)
        assert abs(got[k] - len(s)) <= 0.05 * len(s)


def test_marks_quartiles(spark, data_dir):
    rows = column(spark, data_dir, "exam_marks", "grade", "marks")
    groups = defaultdict(list)
    for grade, m in rows:
        if m is not None:
            groups[("grade", grade)].append(m)
            groups[("all", None)].append(m)
    got = marks.approx_marks_quartiles(spark, data_dir).collect()
    assert {(r.scope, r.grade) for r in got} == set(groups)
    for r in got:
        values = groups[(r.scope, r.grade)]
        assert r.q25 <= r.q50 <= r.q75
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert within_rank(values, v, p)


def test_load_delay_quantiles(spark, data_dir):
    rows = column(spark, data_dir, "shop_orders", "order_status", "order_date", "loaded_at")
    groups = defaultdict(list)
    for status, start, end in rows:
        groups[status].append((end - start).total_seconds())
    got = orders.approx_load_delay_quantiles(spark, data_dir).collect()
    assert {r.order_status for r in got} == set(groups)
    for r in got:
        values = groups[r.order_status]
        assert r.n_rows == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(values, v, p)


def test_heavy_customers(spark, data_dir):
    got = {r.customer_id: (r.rows_est, r.share_est) for r in orders.approx_heavy_customers(spark, data_dir).collect()}
    counts = Counter(r[0] for r in column(spark, data_dir, "shop_orders", "customer_id") if r[0] is not None)
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, (est, share) in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(est - counts[k]) <= 0.001 * n
        assert share == pytest.approx(est / n)
