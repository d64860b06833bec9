import pytest
from pyspark.sql import functions as F

from tally.functions import (
    checked_add,
    checked_multiply,
    checked_sequence,
    clean_code,
    concat_strict,
    format_label,
    is_non_numeric,
    lenient_add,
    lenient_number,
    seconds_between,
    sequence_is_valid,
    split_literal,
    strict_long,
)


def test_lenient_number_accepts_decimal_forms_only(spark):
    cases = [
        ("1.5", 1.5), (" 4 ", 4.0), ("1e2", 100.0), ("+3", 3.0), ("-1", -1.0), (".5", 0.5),
        ("", None), ("bolt", None), ("n/a", None), ("1d", None), ("1_000", None),
        ("NaN", None), ("Infinity", None), (None, None), ("1.", 1.0), ("4\t", None), ("4\n", None),
    ]
    df = spark.createDataFrame(cases, "t string, want double")
    got = df.select("t", "want", lenient_number("t").alias("got")).collect()
    for r in got:
        assert r.got == r.want, r


def test_non_numeric_flags_only_present_text(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(is_non_numeric("t")).collect()] == [False, True, False, True]


def test_lenient_arithmetic_on_names_is_null(spark):
    df = spark.createDataFrame([("Ash", "North", 10)], "name string, sirname string, marks int")
    r = df.select(
        lenient_add("name", 2), F.lit(None), lenient_add("name", "sirname"), lenient_add(F.lit(" 2 "), 2)
    ).first()
    assert r[0] is None and r[2] is None and r[3] == 4.0


def test_strict_long(spark):
    cases = [("00420", 420), ("+5", 5), ("-7", -7), (" 5", None), ("5.0", None), ("10x4", None),
             ("", None), ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807),
             ("5\n", None), ("5\r", None)]
    df = spark.createDataFrame(cases, "t string, want long")
    for r in df.select("want", strict_long("t").alias("got")).collect():
        assert r.got == r.want


def test_checked_arithmetic_fails_on_overflow(spark):
    df = spark.createDataFrame([(2147483647, 1)], "a int, b int")
    with pytest.raises(Exception):
        df.select(checked_add("a", "b")).collect()
    with pytest.raises(Exception):
        df.select(checked_multiply("a", 2)).collect()
    ok = spark.createDataFrame([(40, 4), (None, 1)], "a int, b int")
    assert [r[0] for r in ok.select(checked_add("a", "b")).collect()] == [44, None]


def test_checked_sequence(spark):
    cases = [
        (1, 5, -1, None, False), (1, 5, 0, None, False), (3, 3, 0, [3], True), (None, 5, 1, None, None),
        (5, 1, -1, [5, 4, 3, 2, 1], True), (1, 6, 2, [1, 3, 5], True), (-2, 1, 3, [-2, 1], True),
        (3, 3, -4, [3], True), (1, 2, None, None, None),
    ]
    df = spark.createDataFrame(cases, "lo long, hi long, step long, want array<long>, valid boolean")
    out = df.select("want", "valid", checked_sequence("lo", "hi", "step").alias("got"),
                    sequence_is_valid("lo", "hi", "step").alias("ok")).collect()
    for r in out:
        assert r.got == r.want and r.ok == r.valid, r


def test_text_helpers(spark):
    df = spark.createDataFrame([(" qa ", "a,,b,", None)], "code string, line string, missing string")
    r = df.select(
        clean_code("code"), split_literal("line", ","), split_literal(F.lit(""), ","),
        format_label("order: %d", F.lit(None).cast("long")), concat_strict("code", "missing"),
        split_literal(F.lit("a.b"), "."),
    ).first()
    assert r[0] == "QA"
    assert r[1] == ["a", "", "b", ""]
    assert r[2] == [""]
    assert r[3] == "order: null"
    assert r[4] is None
    assert r[5] == ["a", "b"]


def test_seconds_between(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2021-03-28 00:00:00' AS a, timestamp_ntz'2021-03-29 00:00:01.5' AS b"
    )
    assert df.select(seconds_between("a", "b")).first()[0] == 86401.5
