"""Joint purchases, open orders, funnels and card matches against plain loops over small rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from tally.operators.fuzzy import closest_names
from tally.operators.itemsets import _still_growing, frequent_itemsets
from tally.operators.overlaps import daily_peaks
from tally.plans.activity import funnel
from tally.plans.baskets import products_bought_together

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 2, 27)


def plain_sets(baskets, least):
    counts = Counter(s for items in baskets.values() for n in range(1, len(items) + 1) for s in combinations(sorted(items), n))
    singles = {s[0]: n / len(baskets) for s, n in counts.items() if len(s) == 1}
    found = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= least:
            chance = 1.0
            for item in items:
                chance *= singles[item]
            found[items] = (n, pytest.approx(n / len(baskets)), pytest.approx(n / len(baskets) / chance))
    return found


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("min_share, least", [(0.0, 4), (0.1, 6), (0.95, 57)])
def test_item_sets_of_small_baskets(spark, min_share, least, whole):
    rng = random.Random(2)
    baskets = {i: set(rng.sample("abcdefgé漢", rng.randint(1, 6))) for i in range(60)}
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    rows += rows[:20] + [(None, "a"), (1, None), (777, None)]
    found = frequent_itemsets(spark.createDataFrame(rows, "basket long, item string"), 4, min_share, whole).collect()
    assert {tuple(r["items"]): (r.n_baskets, r.share, r.lift) for r in found} == plain_sets(baskets, least)
    assert all(r.n_items == len(r["items"]) for r in found)


def test_a_huge_basket_and_none(spark):
    rows = [(0, f"item {i}") for i in range(100_000)] + [(b, item) for b in range(1, 12) for item in ("item 1", "item 2")]
    entries = spark.createDataFrame(rows, "basket long, item string")
    assert [(r["items"], r.n_baskets) for r in frequent_itemsets(entries).collect()] == [(["item 1", "item 2"], 12)]
    assert frequent_itemsets(entries.limit(0)).collect() == []


def test_long_sets_in_mixed_company(spark):
    rng = random.Random(5)
    baskets = {i: set("abcdef"[: rng.randint(3, 6)]) | set(rng.sample("uvwxyz0123456789", 3)) for i in range(80)}
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    found = frequent_itemsets(spark.createDataFrame(rows, "basket long, item string"), 12).collect()
    want = plain_sets(baskets, 12)
    assert {tuple(r["items"]): (r.n_baskets, r.share, r.lift) for r in found} == want and len(found) == len(want)
    assert max(map(len, want)) >= 6


def test_baskets_that_cannot_grow_a_set_leave_before_the_shuffle(spark):
    grown = spark.createDataFrame([([5], [0, 1, 2], 3), ([5], [0, 2], 4), ([5], [2, 3], 9), ([6], [0, 1], 7)], "items array<long>, rest array<long>, n long")
    joining = spark.createDataFrame([([5], [2, 0])], "items array<long>, joining array<long>")
    left = _still_growing(grown, joining)
    assert [tuple(r) for r in left.collect()] == [([5], [0, 2], 7)]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "size(" in plan[plan.index("Aggregate") :]


@pytest.mark.parametrize("hot", [False, True])
def test_products_of_ordinary_and_of_huge_orders(spark, tmp_path, monkeypatch, hot):
    # Made-up lines; with ``hot``, one order holds a third of them.
    lines = spark.range(24_000).selectExpr("id DIV 3 AS l_orderkey", "id % 3 + 3 * (id DIV 12000) AS l_partkey")
    if hot:
        lines = lines.unionByName(spark.range(12_000).selectExpr("-1L AS l_orderkey", "id % 3 AS l_partkey"))
    lines.write.parquet(f"{tmp_path}/lineitem.parquet")
    spark.range(7).selectExpr("id AS p_partkey", "concat('part ', id) AS p_name").write.parquet(f"{tmp_path}/part.parquet")
    asked = []
    monkeypatch.setattr("tally.plans.baskets.frequent_itemsets", lambda *a, **k: asked.append(k["whole_baskets"]) or frequent_itemsets(*a, **k))
    found = {tuple(r["items"]): r.n_baskets for r in products_bought_together(spark, str(tmp_path)).collect()}
    sets = [c for first in (0, 3) for n in (2, 3) for c in combinations([f"part {first + i}" for i in range(3)], n)]
    assert found == {s: 4000 + (hot and s[0] < "part 3") for s in sets} and asked == [not hot]


def test_peaks_of_open_intervals(spark):
    rng = random.Random(3)
    moment = lambda: START + rng.choice([dt.timedelta(hours=12), dt.timedelta(minutes=7), DAY]) * rng.randint(0, 12)
    rows = [(moment(), moment()) for _ in range(40)] + [(START + 30 * DAY, START + 33 * DAY), (None, START), (START, None)]
    want = {}
    moments = {t for row in rows for t in row if t} | {START + i * DAY for i in range(40)}
    for t in moments:
        n = sum(a <= t < b for a, b in rows if a and b)
        if n:
            want[t.date()] = max(n, want.get(t.date(), 0))
    frame = spark.createDataFrame(rows, "opens timestamp_ntz, closes timestamp_ntz")
    assert {r.day: r.peak for r in daily_peaks(frame).collect()} == want
    assert daily_peaks(frame.limit(0)).collect() == []


def test_funnels_of_users(spark):
    rng = random.Random(4)
    types = ("view", "click", "purchase", "error", None)
    rows = [(START + dt.timedelta(hours=rng.randint(0, 150)), rng.randint(1, 12), rng.choice(types)) for _ in range(300)]
    rows += rows[:30] + [(None, 1, "view"), (START, None, "view")]
    reached = {}
    for t, user, kind in rows:
        if kind == "view" and t and user:
            own = [(s, k) for s, u, k in rows if u == user and s and t < s <= t + DAY]
            clicks = [s for s, k in own if k == "click"]
            step = 1 + bool(clicks) + any(k == "purchase" and s > min(clicks) for s, k in own if clicks)
            reached[t.date(), user] = max(step, reached.get((t.date(), user), 0))
    want = {}
    for day in {day for day, _ in reached}:
        steps = [step for (d, _), step in reached.items() if d == day]
        for i, kind in enumerate(types[:3], 1):
            n = sum(step >= i for step in steps)
            want[day, i] = (kind, n, n / len(steps))
    found = funnel(spark.createDataFrame(rows, "ts timestamp_ntz, user_id long, event_type string")).collect()
    assert {(r.day, r.step): (r.event_type, r.users, r.share) for r in found} == want and len(found) == len(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names(spark):
    rng = random.Random(6)
    some = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(0, 9)))
    known = [(i % 150, rng.choice(["1", "2", None]), some()) for i in range(160)]
    known += known[:9] + [(900, "1", None)]
    written = [(rng.choice(["1", "2", "3"]), some()) for _ in range(150)] + [(None, "ab"), ("1", None)]
    want = {}
    for block, name in written:
        near = {(edits(name, other), person) for person, b, other in known if b == block and None not in (block, name, other)}
        near = sorted(pair for pair in near if pair[0] <= 2)
        if near:
            people = [(person, other) for person, b, other in set(known) if b == block and other is not None and edits(name, other) == near[0][0]]
            want[block, name] = (near[0][0], len(people), near[0][1])
    found = closest_names(
        spark.createDataFrame(written, "block string, name string"),
        spark.createDataFrame(known, "person_id long, block string, name string"),
    ).collect()
    assert {(r.block, r.name): (r.distance, r.n_people, r.person_id) for r in found} == want and len(found) == len(want)


def test_pieces_of_names_are_not_sent_whole_to_every_task(spark):
    names = spark.range(40).selectExpr("id AS person_id", "CAST(id % 3 AS STRING) AS block", "concat('name ', id) AS name")
    found = closest_names(names.drop("person_id"), names)
    assert len(found.collect()) == 40
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
