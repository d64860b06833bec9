import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tally.plans import (
    customers,
    marks,
    order_history,
    order_text,
    orders,
    profiles,
    residents,
    revenue,
    sequences,
    shoppers,
)

TABLES = ["shoppers", "shopper_json", "shop_orders", "order_text", "exam_marks", "resident_records", "seq_bounds"]
TABLES += ["profile_arrivals", "lineitem", "orders", "customer", "nation", "region"]

# Each job with the DuckDB SQL that states its result over the same Parquet tables.
CHECKED = [
    (orders.order_log_profile, orders.ORDER_LOG_PROFILE_SQL),
    (orders.order_row_count, orders.ORDER_ROW_COUNT_SQL),
    (orders.order_distinct_customers, orders.ORDER_DISTINCT_CUSTOMERS_SQL),
    (orders.order_status_counts, orders.ORDER_STATUS_COUNTS_SQL),
    (orders.order_status_clean_counts, orders.ORDER_STATUS_CLEAN_COUNTS_SQL),
    (orders.order_global_summary, orders.ORDER_GLOBAL_SUMMARY_SQL),
    (orders.order_status_conditional_counts, orders.ORDER_STATUS_CONDITIONAL_COUNTS_SQL),
    (orders.order_conditional_value, orders.ORDER_CONDITIONAL_VALUE_SQL),
    (orders.order_first_rows, orders.ORDER_FIRST_ROWS_SQL),
    (orders.order_sql_summary, orders.ORDER_SQL_SUMMARY_SQL),
    (orders.order_foreach_audit, orders.ORDER_FOREACH_AUDIT_SQL),
    (orders.order_map_rows, orders.ORDER_MAP_ROWS_SQL),
    (orders.order_rename_select, orders.ORDER_RENAME_SELECT_SQL),
    (orders.order_labels, orders.ORDER_LABELS_SQL),
    (orders.order_customer_orphans, orders.ORDER_CUSTOMER_ORPHANS_SQL),
    (orders.customer_order_counts, orders.CUSTOMER_ORDER_COUNTS_SQL),
    (orders.order_status_daily_counts, orders.ORDER_STATUS_DAILY_COUNTS_SQL),
    (orders.order_status_customers, orders.ORDER_STATUS_CUSTOMERS_SQL),
    (orders.order_load_delay_by_status, orders.ORDER_LOAD_DELAY_BY_STATUS_SQL),
    (orders.order_distinct_rows, orders.ORDER_DISTINCT_ROWS_SQL),
    (orders.order_latest_status, orders.ORDER_LATEST_STATUS_SQL),
    (orders.order_status_transitions, orders.ORDER_STATUS_TRANSITIONS_SQL),
    (orders.order_status_durations, orders.ORDER_STATUS_DURATIONS_SQL),
    (orders.customer_state_orders, orders.CUSTOMER_STATE_ORDERS_SQL),
    (shoppers.shopper_zipcode_formats, shoppers.SHOPPER_ZIPCODE_FORMATS_SQL),
    (profiles.shopper_profile_mismatches, profiles.SHOPPER_PROFILE_MISMATCHES_SQL),
    (shoppers.shopper_state_clean_counts, shoppers.SHOPPER_STATE_CLEAN_COUNTS_SQL),
    (shoppers.shopper_repeat_report, shoppers.SHOPPER_REPEAT_REPORT_SQL),
    (shoppers.shopper_view_preview, shoppers.SHOPPER_VIEW_PREVIEW_SQL),
    (marks.marks_summary, marks.MARKS_SUMMARY_SQL),
    (marks.marks_conditional_total, marks.MARKS_CONDITIONAL_TOTAL_SQL),
    (marks.marks_sirname_totals, marks.MARKS_SIRNAME_TOTALS_SQL),
    (marks.marks_sirname_name_totals, marks.MARKS_SIRNAME_NAME_TOTALS_SQL),
    (marks.marks_spec_totals, marks.MARKS_SPEC_TOTALS_SQL),
    (marks.marks_expressions, marks.MARKS_EXPRESSIONS_SQL),
    (marks.marks_equality_flag, marks.MARKS_EQUALITY_FLAG_SQL),
    (marks.marks_lenient_arithmetic, marks.MARKS_LENIENT_ARITHMETIC_SQL),
    (marks.marks_concat_names, marks.MARKS_CONCAT_NAMES_SQL),
    (marks.marks_grade_counts, marks.MARKS_GRADE_COUNTS_SQL),
    (marks.marks_distinct_names_by_sirname, marks.MARKS_DISTINCT_NAMES_BY_SIRNAME_SQL),
    (marks.marks_null_profile, marks.MARKS_NULL_PROFILE_SQL),
    (marks.marks_top_students, marks.MARKS_TOP_STUDENTS_SQL),
    (order_text.order_text_typed_load, order_text.ORDER_TEXT_TYPED_LOAD_SQL),
    (order_text.order_text_status_counts, order_text.ORDER_TEXT_STATUS_COUNTS_SQL),
    (order_text.order_text_fields, order_text.ORDER_TEXT_FIELDS_SQL),
    (order_text.order_text_customer_cast, order_text.ORDER_TEXT_CUSTOMER_CAST_SQL),
    (residents.resident_records_load, residents.RESIDENT_RECORDS_LOAD_SQL),
    (residents.resident_city_ages, residents.RESIDENT_CITY_AGES_SQL),
    (sequences.sequence_lists, sequences.SEQUENCE_LISTS_SQL),
    (order_history.order_status_history, order_history.ORDER_STATUS_HISTORY_SQL),
    (order_history.order_status_backlog, order_history.ORDER_STATUS_BACKLOG_SQL),
    (order_history.customer_monthly_retention, order_history.CUSTOMER_MONTHLY_RETENTION_SQL),
    (customers.customer_overview, customers.CUSTOMER_OVERVIEW_SQL),
    (customers.city_market_share, customers.CITY_MARKET_SHARE_SQL),
    (marks.marks_grade_audit, marks.MARKS_GRADE_AUDIT_SQL),
    (profiles.customer_master_refresh, profiles.CUSTOMER_MASTER_REFRESH_SQL),
    (profiles.order_profile_at_time, profiles.ORDER_PROFILE_AT_TIME_SQL),
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_bag(rows):
    return sorted((norm(r) for r in rows), key=repr)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_job_matches_sql(spark, dataset, job, sql):
    data_dir, con = dataset
    assert as_bag(job(spark, data_dir).collect()) == as_bag(con.execute(sql).fetchall())


def test_marks_expressions_sql_text_equals_columns(spark, small_dir):
    df = marks.marks_expressions(spark, small_dir)
    by_column = df.select("student_id", (F.col("marks") + F.col("grade")).alias("x"))
    assert as_bag(df.select("student_id", "new_col").collect()) == as_bag(by_column.collect())


def test_summary_syntaxes_agree_on_the_gradebook(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/exam_marks.parquet")
    a = marks.summary_columns(df).first()
    assert marks.summary_fragments(df).first() == a
    assert marks.summary_statement(spark, df).first() == a


def test_landing_refuses_an_existing_folder(spark, small_dir, out):
    with pytest.raises(Exception):
        residents.resident_records_load(spark, small_dir, out)


def test_latest_status_rerun_leaves_table_unchanged(spark, small_dir, out):
    first = as_bag(orders.order_latest_status(spark, small_dir, out).collect())
    second = as_bag(orders.order_latest_status(spark, small_dir, out).collect())
    assert first == second


def test_residents_quarantine_holds_unparsable_payloads(spark, data_root, out):
    data_dir = os.path.join(data_root, "odd")
    target = os.path.join(out, "residents")
    residents.resident_records_load(spark, data_dir, target)
    bad = residents.resident_quarantine(spark, target)
    con = duck(data_dir)
    want = con.execute(
        "SELECT record_id, payload FROM resident_records WHERE NOT json_valid(payload) "
        "OR json_type(CASE WHEN json_valid(payload) THEN payload END::JSON) <> 'OBJECT'"
    ).fetchall()
    assert as_bag(bad.collect()) == as_bag(want)


def test_inferred_residents_columns(spark, small_dir):
    df = residents.resident_records_inferred_load(spark, small_dir)
    assert df.columns == ["record_id", "age", "city", "name", "zip"]
    assert dict(df.dtypes)["age"] == "string"


def test_shopper_fullname_struct(spark, dataset):
    data_dir, _ = dataset
    df = shoppers.shopper_fullname_struct(spark, data_dir)
    assert df.schema["fullname"].dataType.simpleString() == "struct<firstname:string,lastname:string>"
    src = spark.read.parquet(f"{data_dir}/shoppers.parquet")
    want = [(r.customer_id, (r.customer_fname, r.customer_lname), r.customer_city) for r in src.collect()]
    got = [(r.customer_id, tuple(r.fullname), r.city) for r in df.collect()]
    assert as_bag(got) == as_bag(want)


def test_student_name_array_round_trip(spark, dataset):
    data_dir, _ = dataset
    df = marks.student_name_array(spark, data_dir)
    src = spark.read.parquet(f"{data_dir}/exam_marks.parquet")
    want = [(r.student_id, (r.name, r.sirname)) for r in src.collect()]
    assert as_bag((r.student_id, tuple(r.names)) for r in df.collect()) == as_bag(want)


def test_order_csv_partitioned_write_is_safe_to_rerun(spark, out):
    # Made-up order lines over two months plus one without a date.
    lines = [
        "1,2021-01-05 10:00:00.0,7,COMPLETE",
        "2,2021-02-06 11:00:00.0,8,CLOSED",
        "2,2021-02-06 11:00:00.0,8,CLOSED",
        "3,not a date,9,PENDING",
    ]
    src = os.path.join(out, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    target = os.path.join(out, "by_month")
    first = as_bag(order_text.order_csv_partitioned_write(spark, src, target).collect())
    again = as_bag(order_text.order_csv_partitioned_write(spark, src, target).collect())
    assert first == again and len(first) == 4
    # A later load of February only replaces February.
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("4,2021-02-07 09:00:00.0,5,SHIPPED\n")
    after = order_text.order_csv_partitioned_write(spark, src, target)
    got = sorted((r.order_id, str(r.month)) for r in after.collect())
    assert got == [(1, "2021-01-01"), (3, "None"), (4, "2021-02-01")]


def test_conditional_counts_for_a_status_that_never_occurs(spark, small_dir):
    row = orders.order_status_conditional_counts(spark, small_dir, status="?").first()
    assert (row.matched_rows, row.matched_id_sum, row.hot_rows) == (0, None, 0)
    lower = orders.order_status_conditional_counts(spark, small_dir, status="complete").first()
    assert lower.matched_rows < orders.order_status_conditional_counts(spark, small_dir).first().matched_rows


def test_conditional_total_for_a_missing_sirname_is_null(spark, small_dir):
    assert marks.marks_conditional_total(spark, small_dir, sirname="Nowhere").first().new_col_1 is None


def test_revenue_matches_sql(spark, dataset):
    """Sums of fractions depend a little on their order, so they are compared to the cent."""
    data_dir, con = dataset
    rows = {tuple(r)[:5]: r.revenue for r in revenue.revenue_report(spark, data_dir).collect()}
    want = {r[:5]: r[5] for r in con.execute(revenue.REVENUE_REPORT_SQL).fetchall()}
    assert rows == pytest.approx(want, abs=0.005, rel=1e-12)
