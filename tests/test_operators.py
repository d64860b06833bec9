import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.operators import (
    agg_by_spec,
    audit_rows,
    distinct_with_copies,
    fields_per_row,
    first_rows,
    generated_sums,
    group_count,
    group_measures,
    latest_per_key,
    map_records,
    orphan_keys,
    rename_by_map,
    rename_positional,
    repeated_keys,
    sum_where,
    table_profile,
)
from tally.plans.marks import conditional_total, summary_columns, summary_fragments, summary_statement

# The gradebook's golden fixture: marks 10..50, grades 2,3,3,4,5 (names made up).
MARKS = [
    ("Ash", "North", 10, 2),
    ("Birch", "South", 20, 3),
    ("Cedar", "South", 30, 3),
    ("Elm", "South", 40, 4),
    ("Fir", "North", 50, 5),
]
MARKS_DDL = "name string, sirname string, marks int, grade int"


@pytest.fixture
def marks(spark):
    return spark.createDataFrame(MARKS, MARKS_DDL)


def test_summary_three_syntaxes_agree(spark, marks):
    want = (5, 5, 150, 3.4)
    assert tuple(summary_columns(marks).first()) == want
    assert tuple(summary_fragments(marks).first()) == want
    assert tuple(summary_statement(spark, marks, "gradebook_test").first()) == want
    empty = spark.createDataFrame([], MARKS_DDL)
    assert tuple(summary_columns(empty).first()) == (0, 0, None, None)


def test_conditional_total(marks):
    assert conditional_total(marks, "South").first()[0] == 90
    assert conditional_total(marks, "Nowhere").first()[0] is None
    assert marks.select(sum_where(F.col("marks") > 100, F.col("marks"))).first()[0] is None


def test_grouped_measures_and_names(marks):
    got = {r[0]: tuple(r[1:]) for r in group_measures(
        marks, ["sirname"], {"tot_marks": F.sum("marks"), "tot_grade": F.sum("grade")}).collect()}
    assert got == {"South": (90, 10), "North": (60, 7)}
    spec = agg_by_spec(marks, ["sirname"], {"marks": "sum", "grade": "max", "name": "count"})
    assert spec.columns == ["sirname", "sum_marks", "max_grade", "count_name"]
    with pytest.raises(ValueError):
        agg_by_spec(marks, ["sirname"], {"marks": "median"})
    pairs = rename_by_map(
        generated_sums(marks, ["sirname", "name"], ["marks", "grade"]),
        {"sum(marks)": "tot_marks", "sum(grade)": "tot_grade", "sum(absent)": "x"},
    )
    assert pairs.columns == ["sirname", "name", "tot_marks", "tot_grade"]
    assert pairs.count() == 5


def test_group_count_keeps_null_group(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("A",)], "k string")
    assert sorted(group_count(df, "k").collect(), key=repr) == sorted(
        [("a", 2), (None, 2), ("A", 1)], key=repr
    )


def test_table_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "id bigint, t string")
    got = [tuple(r) for r in table_profile(df).orderBy("col_pos").collect()]
    assert got == [(1, "id", "bigint", 2, 3, 1), (2, "t", "string", 2, 3, 2)]


def test_latest_and_distinct(spark):
    rows = [
        (1, "a", 10), (1, "b", 20), (1, "b", 20), (2, "c", 5), (3, None, 7), (3, "d", 1),
    ]
    df = spark.createDataFrame(rows, "id long, status string, ts long")
    latest = {r.id: (r.status, r.ts, r.n) for r in latest_per_key(df, "id", "ts", "n").collect()}
    assert latest == {1: ("b", 20, 2), 2: ("c", 5, 1), 3: (None, 7, 2)}
    copies = {(r.id, r.status, r.ts): r.copies for r in distinct_with_copies(df).collect()}
    assert copies[(1, "b", 20)] == 2 and len(copies) == 5


def test_repeated_keys_compares_nulls_as_equal(spark):
    rows = [(1, "x", None), (1, "x", None), (2, "y", "z"), (2, "y", None), (3, "q", "r"),
            (None, "n", None), (None, "n", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    got = {r.id: (r.copies, r.identical) for r in repeated_keys(df, "id").collect()}
    assert got == {1: (2, True), 2: (2, False), None: (2, True)}


def test_orphans(spark):
    facts = spark.createDataFrame(
        [(1, 10), (1, 11), (9, 12), (9, 12), (None, 13), (8, 14)], "customer_id long, order_id long"
    )
    master = spark.createDataFrame([(1,), (2,), (1,)], "customer_id long")
    got = orphan_keys(facts, master, "customer_id",
                      {"n_rows": F.count(F.lit(1)), "n_orders": F.count_distinct("order_id")})
    assert sorted(tuple(r) for r in got.collect()) == [(8, 1, 1), (9, 2, 1)]


def test_fields_per_row_numbers_copies_across_chunks(spark):
    lines = ["a,b", "a,b", "a,b", "", "x,,y,", "a,b", "", "q"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(tuple(r) for r in fields_per_row(df, chunk=2).collect())
    want = []
    for line, n in Counter(lines).items():
        for occ in range(1, n + 1):
            for pos, field in enumerate(line.split(",")):
                want.append((line, occ, pos, field))
    assert got == sorted(want)


def test_first_rows_and_renames(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "k long, v string")
    assert [tuple(r) for r in first_rows(df, 3, ["k", "v"]).collect()] == [(1, "a"), (1, "a"), (2, "b")]
    assert first_rows(df, 10, ["k"]).count() == 4
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        rename_positional(df, ["x"])


def test_map_records_and_audit(spark):
    df = spark.createDataFrame([(i,) for i in [5, 7, None, 9]], "order_id long")
    mapped = map_records(df, lambda r: (r["order_id"], None if r["order_id"] is None else r["order_id"] * 2),
                         "id bigint, value bigint")
    assert sorted(tuple(r) for r in mapped.collect() if r.id) == [(5, 10), (7, 14), (9, 18)]
    by_name = map_records(df, lambda r: {"id": r["order_id"]}, "id bigint")
    assert by_name.count() == 4
    big = spark.range(0, 10_000, numPartitions=7).select((F.col("id") + 2**40).alias("order_id"))
    n, s = audit_rows(big, "order_id")
    assert n == 10_000 and s == sum(range(10_000)) + 10_000 * 2**40


def test_broadcast_key_limit_reads_the_session_threshold(spark):
    from tally.operators.validation import BROADCAST_BYTES_PER_KEY, broadcast_key_limit

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for setting, size in (("10485760", 10485760), ("10m", 10 << 20), ("2MB", 2 << 20), ("-1", 0)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
            assert broadcast_key_limit(spark) == size // BROADCAST_BYTES_PER_KEY
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orphans_without_broadcast_use_a_shuffled_filter(spark):
    facts = spark.createDataFrame([(1, 10), (9, 12), (9, 13), (8, 14)], "customer_id long, order_id long")
    master = spark.createDataFrame([(1,)], "customer_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        got = orphan_keys(facts, master, "customer_id", {"n_rows": F.count(F.lit(1))})
        assert sorted(tuple(r) for r in got.collect()) == [(8, 1), (9, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
