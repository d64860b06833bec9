import csv
import io
import os

import pytest

from tally.sources import (
    ORDER_LINE_FIELDS,
    land_lines,
    parse_lines_strict,
    read_csv_declared,
    read_csv_headerless_inferred,
    read_csv_with_header,
    parse_json_lines,
    read_json_lines,
    read_text_lines,
    records_declared,
    records_inferred,
    records_keyed,
    records_scalar,
)
from tally.sources.records import bind_json_records, is_json_object, json_records_inferred

# Made-up export lines for these tests, including the odd ones the loaders must handle.
ORDER_LINES = [
    "50000000001,2021-01-01 00:23:32.0,1643,PENDING_PAYMENT",
    "50000000002,2021-01-01 03:18:52.0,n/a,CLOSED",
    "",
    "50000000003,2021-01-02 05:30:08.0,12",
    '50000000004,2021-01-03 08:10:30.0,7,"COMPLETE,REVIEW"',
    "00050000000005,2021-02-01 08:26:16.0,9,SHIPPED ,web",
    "50000000006,2021-02-01 11:49:07.0,,COMPLETE",
    "50000000001,2021-01-01 00:23:32.0,1643,PENDING_PAYMENT",
]


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_text_lines_keep_blank_and_repeats(spark, out):
    write_lines(out, "a.txt", ORDER_LINES)
    got = sorted(r.value for r in read_text_lines(spark, out).collect())
    assert got == sorted(ORDER_LINES)


def test_headerless_inference_fixes_the_field_count(spark, out):
    # The first line has three fields; the table still has four columns.
    write_lines(out, "a.csv", [ORDER_LINES[3]] + ORDER_LINES)
    df = read_csv_headerless_inferred(spark, out, n_fields=4)
    assert df.dtypes == [("_c0", "bigint"), ("_c1", "timestamp"), ("_c2", "string"), ("_c3", "string")]
    rows = df.collect()
    assert len(rows) == len(ORDER_LINES)  # blank line dropped, first line added
    quoted = [r for r in rows if r._c0 == 50000000004][0]
    assert quoted._c3 == "COMPLETE,REVIEW"
    padded = [r for r in rows if r._c0 == 50000000005][0]
    assert padded._c3 == "SHIPPED "
    empty = [r for r in rows if r._c0 == 50000000006][0]
    assert empty._c2 is None


def test_headerless_inference_of_small_integers(spark, out):
    write_lines(out, "a.csv", ["1,x", "2,", "+3,y"])
    df = read_csv_headerless_inferred(spark, out, n_fields=3)
    assert df.dtypes == [("_c0", "int"), ("_c1", "string"), ("_c2", "string")]


def test_declared_csv_keeps_other_fields_of_a_bad_line(spark, out):
    write_lines(out, "a.csv", ORDER_LINES)
    df = read_csv_declared(spark, out, "order_id bigint, order_date date, customer_id bigint, order_status string")
    rows = {(r.order_id, r.customer_id, r.order_status, str(r.order_date)) for r in df.collect()}
    assert (50000000002, None, "CLOSED", "2021-01-01") in rows
    assert (50000000003, 12, None, "2021-01-02") in rows
    assert (50000000005, 9, "SHIPPED ", "2021-02-01") in rows
    assert (50000000004, 7, "COMPLETE,REVIEW", "2021-01-03") in rows
    assert df.count() == 7


def test_csv_with_header_round_trip(spark, out):
    # Made-up customers: codes with leading zeros, a trailing space, a quote and a comma.
    rows = [
        ("1", "Ana", "Street 1 ", "00412"),
        ("2", "Béa", 'Says "hi", twice', "12345-6789"),
        ("3", "Cy", "", "0991"),
    ]
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["customer_id", "customer_fname", "customer_street", "customer_zipcode"])
    for r in rows:
        w.writerow([v if v != "" else None for v in r])
    with open(os.path.join(out, "c.csv"), "w", encoding="utf-8") as f:
        f.write(buf.getvalue())
    df = read_csv_with_header(spark, out).orderBy("customer_id")
    assert df.dtypes[0] == ("customer_id", "int")
    assert df.dtypes[3] == ("customer_zipcode", "string")
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (1, "Ana", "Street 1 ", "00412")
    assert got[1][2] == 'Says "hi", twice'
    assert got[2][2] is None


def test_json_lines_rules(spark, out):
    # Made-up profiles: missing inner key, id as text, a cut-off line, extra key, escapes.
    lines = [
        '{"customer_id": 1, "fullname": {"firstname": "A"}, "city": "X"}',
        '{"customer_id": "2", "fullname": {"firstname": "B", "lastname": "C"}, "city": "Y"}',
        '{"customer_id": 3, "fullname": null}',
        '{"customer_id":4,"fullname":{"firstname":"\\u00e9l","lastname":"D"},"city":"Z","segment":"r"}',
        '{"customer_id": 5, "fullname": {"firstname": "él", "lastn',
        '{"customer_id": 6}',
    ]
    write_lines(out, "p.json", lines)
    schema = "customer_id bigint, fullname struct<firstname:string,lastname:string>, city string"
    got = {r.customer_id: r for r in read_json_lines(spark, out, schema).collect() if r.customer_id}
    rows = read_json_lines(spark, out, schema).collect()
    assert len(rows) == 6
    assert got[1].fullname.firstname == "A" and got[1].fullname.lastname is None
    assert got[3].fullname is None and got[3].city is None
    assert got[4].fullname.firstname == "él"
    assert 5 not in got
    assert sum(1 for r in rows if r.customer_id is None and r.fullname is None and r.city is None) == 1
    assert any(r.customer_id is None and r.city == "Y" for r in rows)


def test_strict_parse_and_landing(spark, out):
    lines = spark.createDataFrame([(v,) for v in ORDER_LINES], "value string")
    parsed = parse_lines_strict(lines, ORDER_LINE_FIELDS)
    landed = land_lines(parsed, os.path.join(out, "landed"))
    good = sorted(tuple(r) for r in landed.good(spark).collect())
    assert good == sorted(
        [
            (50000000001, "2021-01-01 00:23:32.0", 1643, "PENDING_PAYMENT"),
            (50000000001, "2021-01-01 00:23:32.0", 1643, "PENDING_PAYMENT"),
            (50000000004, "2021-01-03 08:10:30.0", 7, '"COMPLETE'),
            (50000000005, "2021-02-01 08:26:16.0", 9, "SHIPPED "),
        ]
    )
    bad = sorted(r.line for r in landed.quarantine(spark).collect())
    assert bad == sorted([ORDER_LINES[1], ORDER_LINES[2], ORDER_LINES[3], ORDER_LINES[6]])
    assert tuple(landed.counts(spark).first()) == (4, 4)
    assert (landed.good_lines, landed.bad_lines) == (4, 4)


def test_landing_with_no_rows_reads_back_empty(spark, out):
    lines = spark.createDataFrame([], "value string")
    landed = land_lines(parse_lines_strict(lines, ORDER_LINE_FIELDS), os.path.join(out, "empty"))
    assert landed.good(spark).count() == 0
    assert tuple(landed.counts(spark).first()) == (0, 0)


def test_records(spark):
    sc = spark.sparkContext
    df = records_inferred(spark, sc.parallelize([(1, "a", 10), (2, None, None)]), ["id", "name", "marks"])
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("marks", "bigint")]
    ddl = "name: string, sirname: string, marks: int, grade: int"
    recs = [("Ash", "North", 10, 2), ("Birch", None, None, 3)]
    a = records_declared(spark, sc.parallelize(recs), ddl)
    b = records_declared(spark, sc.parallelize(recs), a.schema)
    assert a.collect() == b.collect()
    assert a.dtypes == [("name", "string"), ("sirname", "string"), ("marks", "int"), ("grade", "int")]
    empty = records_declared(spark, [], ddl)
    assert empty.count() == 0 and empty.columns == ["name", "sirname", "marks", "grade"]
    with pytest.raises(Exception):
        records_declared(spark, sc.parallelize([("Ash", "North", "ten", 2)]), ddl).collect()
    with pytest.raises(Exception):
        records_declared(spark, sc.parallelize([("Ash", "North")]), ddl).collect()
    scal = records_scalar(spark, sc.parallelize([1, None, 3]), "int")
    assert scal.columns == ["value"] and sorted(r.value for r in scal.collect() if r.value) == [1, 3]
    with pytest.raises(ValueError):
        records_scalar(spark, sc.parallelize([1, 2]), None)


def test_json_records_by_key(spark):
    # Made-up key-value records; record 3 is cut off, record 4 is not an object.
    recs = [
        (1, '{"age": 71, "name": "Q", "city": "R"}'),
        (2, '{"name": "F", "age": "20", "city": "S", "zip": "01234"}'),
        (3, '{"age": 50, "name": "O'),
        (4, "[1, 2]"),
        (5, '{"city": null, "name": "N", "age": 5000000000}'),
        (6, '{}'),
        (7, '{"name": "P", "nested": {"a": [1, 2'),
    ]
    df = spark.createDataFrame(recs, "record_id long, payload string")
    bound = df.select(
        "record_id", bind_json_records("payload", "name string, age int, city string").alias("s"),
        is_json_object("payload").alias("ok"),
    ).orderBy("record_id").collect()
    assert tuple(bound[0].s) == ("Q", 71, "R")
    assert tuple(bound[1].s) == ("F", None, "S")
    assert bound[2].ok is False and tuple(bound[2].s) == (None, None, None)
    assert bound[3].ok is False
    assert tuple(bound[4].s) == ("N", None, None)
    assert bound[5].ok is True and bound[6].ok is False
    inferred = json_records_inferred(df, "payload", keep=["record_id"]).orderBy("record_id")
    assert inferred.columns == ["record_id", "age", "city", "name", "zip"]
    assert inferred.dtypes[1] == ("age", "string")
    got = [tuple(r) for r in inferred.collect()]
    assert got[0] == (1, "71", "R", "Q", None)
    assert got[1] == (2, "20", "S", "F", "01234")
    assert len(got) == 4


def test_keyed_records_and_ranges(spark):
    from tally.sources import range_table, records_keyed

    sc = spark.sparkContext
    dicts = [{"name": "Ann", "age": 30, "city": "X"}, {"name": "Bo", "city": "Y", "zip": "01234"}]
    declared = records_keyed(spark, sc.parallelize(dicts), "name string, age int, city string")
    assert declared.columns == ["name", "age", "city"]
    assert sorted(tuple(r) for r in declared.collect()) == [("Ann", 30, "X"), ("Bo", None, "Y")]
    inferred = records_keyed(spark, [{"marks": [10, 20], "name": ["a", "b"]}])
    assert inferred.columns == ["marks", "name"] and inferred.count() == 1
    assert inferred.first().marks == [10, 20]
    r = range_table(spark, 1, 10)
    assert sorted(x.id for x in r.collect()) == list(range(1, 10))


def test_timestamp_shape_is_a_cheap_precheck():
    import re as _re

    from tally.sources.inference import timestamp_shape

    shape = timestamp_shape("yyyy-MM-dd HH:mm:ss.S")
    assert _re.search(shape.replace(r"\z", "$"), "2021-01-01 00:23:32.0")
    assert not _re.search(shape.replace(r"\z", "$"), "COMPLETE")
    assert timestamp_shape("dd MMM yyyy") is None
    assert timestamp_shape("yyyy-MM-dd'T'HH") is None


def test_quarantine_only_writes_bad_lines(spark, out):
    from tally.sources import quarantine_lines

    lines = spark.createDataFrame([(v,) for v in ORDER_LINES], "value string")
    target = os.path.join(out, "q")
    assert quarantine_lines(parse_lines_strict(lines, ORDER_LINE_FIELDS), target) == 4
    got = sorted(r.line for r in spark.read.parquet(target).collect())
    assert got == sorted([ORDER_LINES[1], ORDER_LINES[2], ORDER_LINES[3], ORDER_LINES[6]])


def test_records_from_a_pandas_frame_and_nested_tuples(spark):
    import pandas as pd

    frame = pd.DataFrame({"n": ["Alice", "Bob"], "a": [1, 2]})
    df = records_inferred(spark, frame, ["name", "age"])
    assert df.columns == ["name", "age"] and sorted(tuple(r) for r in df.collect()) == [("Alice", 1), ("Bob", 2)]
    # Made-up nested customer records: (id, (first, last), city).
    nested = [(1, ("Ann", "Lee"), "Oslo"), (2, ("Bo", None), None)]
    ddl = "customer_id long, fullname struct<firstname:string,lastname:string>, city string"
    got = records_declared(spark, spark.sparkContext.parallelize(nested), ddl).orderBy("customer_id").collect()
    assert got[0].fullname.firstname == "Ann" and got[1].fullname.lastname is None and got[1].city is None


def test_zero_padded_digits_infer_as_integers(spark, out):
    write_lines(out, "a.csv", ["00420,x", "7,y"])
    df = read_csv_headerless_inferred(spark, out, n_fields=2)
    assert df.dtypes[0] == ("_c0", "int")
    assert sorted(r._c0 for r in df.collect()) == [7, 420]


def test_inferring_records_needs_values(spark):
    with pytest.raises(Exception):
        records_inferred(spark, spark.sparkContext.parallelize([]), ["id", "name"])


def test_record_types_and_keys_follow_from_all_records(spark):
    late = spark.sparkContext.parallelize([(i, None) for i in range(150)] + [(150, 7)], 3)
    rows = records_inferred(spark, late, ["id", "marks"])
    assert rows.dtypes == [("id", "bigint"), ("marks", "bigint")] and rows.where("marks = 7").count() == 1
    mixed = records_inferred(spark, spark.sparkContext.parallelize([(10,), (20,), ("x",)], 1), ["marks"])
    assert [r.marks for r in mixed.collect()] == ["10", "20", "x"]
    with pytest.raises(Exception, match="(?i)merge"):
        records_inferred(spark, spark.sparkContext.parallelize([(10,), (20.5,)], 1), ["marks"])
    keyed = records_keyed(spark, spark.sparkContext.parallelize([{"b": 1}] * 120 + [{"a": "x", "b": 2}], 2))
    assert keyed.columns == ["a", "b"] and keyed.where("a = 'x' AND b = 2").count() == 1


def test_a_json_line_is_one_whole_object(spark):
    # Made-up lines, most of them damaged on purpose.
    lines = ['{"id": 1}', ' {"id": 2} ', '{"id": 3} tail', '{"id": 4} {"id": 5}', '{"id": 6}, {"id": 7}', '{"id": 8', "", "[1]", "9"]
    parsed = parse_json_lines(spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1), "id long, city string")
    assert [r.id for r in parsed.collect()] == [1, 2] + [None] * 7
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 3  # two say whether the line is valid, one binds all columns


def test_a_declared_date_needs_a_whole_date(spark, out):
    write_lines(out, "a.csv", ["2021,1", "2021-02-03 04:05:06.0,2", "2021-02-03,3", "x,4"])
    rows = sorted(read_csv_declared(spark, out, "day date, n int").collect(), key=lambda r: r.n)
    assert [str(r.day) for r in rows] == ["None", "2021-02-03", "2021-02-03", "None"]


def test_text_that_only_looks_like_json(spark):
    bad = [
        "{'customer_id': 7}",
        '{"customer_id": 8}], [{"x": 2}',
        '{"customer_id": 9}, {"x": 2}',
        '{"customer_id": 1}, "b": {"x": 2}',
        '{"customer_id": 1}} {"x": 2}',
        '{"customer_id": 1} x',
        '{"customer_id": 1',
        '{"customer_id" 1}',
        "[1]",
        "{}]",
        None,
    ]
    good = ['{"customer_id": 3}', ' {"customer_id": 3, "x": [{"y": "}]"}]} ', "{}", '{"a": 1, "a": 2}', '{"a": null}']
    lines = spark.createDataFrame([(text, text in good) for text in bad + good], "value string, valid boolean")
    assert all(r.ok == r.valid for r in lines.select("value", "valid", is_json_object("value").alias("ok")).collect())


def test_text_after_a_declared_date_must_be_a_time(spark, out):
    fields = ["2013-07-25", "2013-07-25 11:12", "2013-07-25 00:00:00.0", "2013-07-25T01:02:03Z", "2013-07-25 junk", "2013-07-25Tx", "2013-07-255"]
    spark.createDataFrame([(f,) for f in fields], "value string").coalesce(1).write.text(f"{out}/dates")
    found = [r.d and str(r.d) for r in read_csv_declared(spark, f"{out}/dates", "d date").collect()]
    assert found == ["2013-07-25"] * 4 + [None] * 3
