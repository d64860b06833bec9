"""Jobs over a few made-up rows, with their results written out by hand."""

import datetime as dt
import os

import pytest

from tally.plans import customers, marks, order_history, order_load, orders, profiles, shoppers

TABLES = {
    "shop_orders": "order_id long, order_date timestamp_ntz, customer_id long, order_status string, loaded_at timestamp_ntz",
    "shoppers": shoppers.CUSTOMER_SCHEMA,
    "shopper_json": "value string",
    "resident_records": "record_id long, payload string",
    "exam_marks": "student_id long, marks int, grade int",
}


def at(text):
    return dt.datetime.fromisoformat(f"2022-{text}")


def day(text):
    return at(text).date()


MARCH = at("03-01 10:00")
LOG = [
    (1, MARCH, 7, "COMPLETE", at("03-01 12:00")),
    (1, MARCH, 7, "COMPLETE", at("03-01 12:00")),
    (1, MARCH, 7, " complete", at("03-03 09:00")),
    (2, MARCH, 7, "PENDING_PAYMENT", at("03-02 10:00")),  # exactly 24 hours after the order
    (2, MARCH, 7, None, at("03-02 10:00:01")),
    (3, at("04-05"), None, "pending_payment ", at("04-05 01:00")),
    (4, at("05-06 08:00"), 8, "PENDING_PAYMENT", at("05-06 08:00")),
    (5, at("04-30 23:59"), 99, "CLOSED", at("05-01")),
]


def shopper(number, first, last, city, state, zip_code):
    return number, first, last, None, None, None, city, state, zip_code


SHOPPERS = [
    shopper(7, "Ann", "Lee", " Oslo", "ny ", "01234"),
    shopper(7, "Ann", "Lee", " Oslo", "ny ", "01234"),
    shopper(8, "Bo", "Ray", "OSLO", " NY", "12345-6789"),
    shopper(9, "Cy", "Day", None, None, "1234"),
    shopper(10, "Di", "Fox", "  ", "TX", None),
    shopper(11, "Ed", "Gil", "Rome", "TX", "12a45"),
]
PROFILES = [
    '{"customer_id": 7, "fullname": {"firstname": "Ann", "lastname": "Lee"}, "city": "Oslo"}',
    '{"customer_id": 7, "fullname": {"firstname": "Ann", "lastname": "Lee"}, "city": "Oslo"}',
    '{"customer_id": 7, "fullname": {"firstname": "Ann"}}',
    '{"customer_id": 8, "fullname": {"firstname": "Bo", "lastname": "Ray"}}',
    '{"customer_id": 9, "fullname": {"firstname": "cy", "lastname": "Day"}}',
    '{"customer_id": 9, "fullname": ',
    '{"customer_id": 55, "fullname": {"firstname": "No", "lastname": "One"}}',
]
RESIDENTS = ['{"city": "oslo"}', '{"city": "OSLO "}', '{"city": "Bern"}', '{"name": "Gus"}', '{"city": "Oslo"']


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("shop")),
        shop_orders=LOG,
        shoppers=SHOPPERS,
        shopper_json=[(line,) for line in PROFILES],
        resident_records=list(enumerate(RESIDENTS)),
    )


def days(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


BACKLOG = [
    *[(d, "COMPLETE", 1) for d in days(day("03-01"), day("05-06"))],
    *[(d, None, 1) for d in days(day("03-02"), day("05-06"))],
    *[(d, "PENDING_PAYMENT", 1) for d in days(day("04-05"), day("05-05"))],
    (day("05-06"), "PENDING_PAYMENT", 2),
    *[(d, "CLOSED", 1) for d in days(day("05-01"), day("05-06"))],
]

EXPECTED = {
    orders.order_status_clean_counts: [("COMPLETE", 3, 1), ("PENDING_PAYMENT", 3, 3), (None, 1, 1), ("CLOSED", 1, 1)],
    orders.order_global_summary: [(8, 3, 19, 0.25)],
    orders.order_sql_summary: [(8, 5, 19, 45007.625)],
    orders.order_status_daily_counts: [
        (day("03-01"), "COMPLETE", 2, 1),
        (day("03-01"), " complete", 1, 1),
        (day("03-01"), "PENDING_PAYMENT", 1, 1),
        (day("03-01"), None, 1, 1),
        (day("04-05"), "pending_payment ", 1, 1),
        (day("04-30"), "CLOSED", 1, 1),
        (day("05-06"), "PENDING_PAYMENT", 1, 1),
    ],
    orders.order_status_customers: [
        (day("03-01"), "COMPLETE", 2, 1),
        (day("03-01"), " complete", 1, 1),
        (day("03-01"), "PENDING_PAYMENT", 1, 1),
        (day("03-01"), None, 1, 1),
        (day("04-01"), "pending_payment ", 1, 0),
        (day("04-01"), "CLOSED", 1, 1),
        (day("05-01"), "PENDING_PAYMENT", 1, 1),
    ],
    orders.order_load_delay_by_status: [
        ("COMPLETE", 2, 7200.0, 7200.0, 0),
        (" complete", 1, 169200.0, 169200.0, 1),
        ("PENDING_PAYMENT", 2, 43200.0, 86400.0, 0),
        (None, 1, 86401.0, 86401.0, 1),
        ("pending_payment ", 1, 3600.0, 3600.0, 0),
        ("CLOSED", 1, 60.0, 60.0, 0),
    ],
    orders.customer_order_counts: [
        (7, 5, 2, MARCH, MARCH),
        (8, 1, 1, at("05-06 08:00"), at("05-06 08:00")),
        (99, 1, 1, at("04-30 23:59"), at("04-30 23:59")),
        (None, 1, 1, at("04-05"), at("04-05")),
    ],
    orders.order_conditional_value: [
        (order, loaded, customer if (order, status) in [(2, "PENDING_PAYMENT"), (4, "PENDING_PAYMENT")] else None)
        for order, _, customer, status, loaded in LOG
    ],
    orders.customer_state_orders: [("NY", 2, 6), (None, 1, 2)],
    shoppers.shopper_state_clean_counts: [("NY", 2, 3), ("TX", 2, 2), (None, 1, 1)],
    shoppers.shopper_zipcode_formats: [
        ("five_digits", 2, 1),
        ("zip_plus_four", 1, 1),
        ("four_digits", 1, 1),
        ("other", 1, 1),
        (None, 1, 1),
    ],
    profiles.shopper_profile_mismatches: [(7, 3, 2), (9, 1, 0)],
    order_history.order_status_history: [
        (1, "COMPLETE", at("03-01 12:00"), None, True),
        (2, "PENDING_PAYMENT", at("03-02 10:00"), at("03-02 10:00:01"), False),
        (2, None, at("03-02 10:00:01"), None, True),
        (3, "PENDING_PAYMENT", at("04-05 01:00"), None, True),
        (4, "PENDING_PAYMENT", at("05-06 08:00"), None, True),
        (5, "CLOSED", at("05-01"), None, True),
    ],
    order_history.order_status_backlog: BACKLOG,
    customers.customer_overview: [
        (7, "Ann", "Lee", "ny ", 2, MARCH, MARCH, " complete", 3),
        (8, "Bo", "Ray", " NY", 1, at("05-06 08:00"), at("05-06 08:00"), "PENDING_PAYMENT", 1),
        (9, "Cy", "Day", None, 0, None, None, None, 1),
        (10, "Di", "Fox", "TX", 0, None, None, None, 0),
        (11, "Ed", "Gil", "TX", 0, None, None, None, 0),
    ],
    customers.city_market_share: [("oslo", 2, 2, 1.0), ("rome", 1, 0, None), ("bern", 0, 1, 0.0)],
}


def same(df, rows):
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result(spark, shop, job):
    got = sorted((tuple(r) for r in job(spark, shop).collect()), key=str)
    assert got == sorted(EXPECTED[job], key=str)


def test_retention_across_a_year_end(spark, out):
    visits = [(1, "2021-12-31"), (1, "2022-01-01"), (2, "2021-12-01"), (2, "2021-12-02"), (2, "2022-03-31"), (3, "2022-01-31")]
    log = [(i, dt.datetime.fromisoformat(when), who, "CLOSED", MARCH) for i, (who, when) in enumerate(visits)]
    log += [log[0], (90, MARCH, None, "CLOSED", MARCH)]
    december, january = dt.date(2021, 12, 1), dt.date(2022, 1, 1)
    same(
        order_history.customer_monthly_retention(spark, write_tables(spark, out, shop_orders=log)),
        [(december, 0, 2, 2, 1.0), (december, 1, 1, 2, 0.5), (december, 3, 1, 2, 0.5), (january, 0, 1, 1, 1.0)],
    )


def test_a_status_that_comes_back_starts_a_new_period(spark, out):
    log = [(1, MARCH, 1, status, at(f"03-0{i}")) for i, status in enumerate(["A", "a ", "B", "B", "A"], 1)]
    found = order_history.order_status_history(spark, write_tables(spark, out, shop_orders=log))
    same(
        found.drop("order_id"),
        [("A", at("03-01"), at("03-03"), False), ("B", at("03-03"), at("03-05"), False), ("A", at("03-05"), None, True)],
    )


def test_grades_against_the_usual_one(spark, out):
    rows = [(1, 50, 3), (2, 50, 3), (3, 50, 4), (4, 60, 5), (5, 60, 2), (6, 50, None), (7, None, 1)]
    same(marks.marks_grade_audit(spark, write_tables(spark, out, exam_marks=rows)), [(3, 50, 4, 3, 3), (4, 60, 5, 2, 2)])


def test_customer_csv(spark, out):
    with open(os.path.join(out, "export.csv"), "w") as f:
        f.write('customer_id,customer_state,customer_zipcode\n1,NY,01234\n2," NY",\n3,,12345-6789\n')
    same(
        shoppers.customer_csv_profile(spark, out),
        [(1, "customer_id", "int", 3, 3), (2, "customer_state", "string", 3, 3), (3, "customer_zipcode", "string", 3, 3)],
    )
    same(shoppers.customer_csv_state_counts(spark, out), [("NY", 1), (" NY", 1), (None, 1)])


def test_both_order_feeds_in_one_table(spark, shop, out):
    lines = [
        "1,2022-03-01 10:00:00.0,7,CLOSED",
        "1,2022-03-01 10:00:00.0,8,OPEN",
        "20,2022-01-02 03:04:05.0,5,closed ",
        "20,2022-01-02 09:00:00.0,5,CLOSED",
        "21,2022-01-03 00:00:00.0,5,CLOSED",
        "21,2022-01-03 00:00:00.0,,CLOSED",
        '22,2022-01-04 00:00:00.0,,"  "',
        "22,2022-01-04 00:00:00.0,,",
        "x,2022-01-05 00:00:00.0,5,CLOSED",
    ]
    export, target = os.path.join(out, "export"), os.path.join(out, "table")
    os.makedirs(export)
    with open(os.path.join(export, "orders.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    same(
        order_load.orders_unified_load(spark, shop, export, target),
        [
            (1, day("03-01"), 7, "COMPLETE", "log"),
            (2, day("03-01"), 7, None, "log"),
            (3, day("04-05"), None, "PENDING_PAYMENT", "log"),
            (4, day("05-06"), 8, "PENDING_PAYMENT", "log"),
            (5, day("04-30"), 99, "CLOSED", "log"),
            (20, day("01-02"), 5, "CLOSED", "export"),
            (22, day("01-04"), None, None, "export"),
        ],
    )
    aside = order_load.set_aside_orders(spark, target)
    same(aside.select("order_id", "customer_id"), [(21, 5), (21, None), (None, 5)])
