"""Jobs over the order status log (``shop_orders``).

The log has one row per arrival of an order record: an order may arrive again with a new
status, some rows repeat exactly, and one customer holds about a tenth of all rows.  Every job
here is a single scan with column pruning followed by at most one or two grouped aggregations;
none joins the log with itself or sorts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.functions import clean_code, exact_sum, format_label, seconds_between
from tally.operators import (
    approx_distinct,
    approx_quantiles,
    audit_table,
    count_where,
    distinct_with_copies,
    first_rows,
    group_count,
    heavy_hitters,
    latest_per_key,
    map_records,
    orphan_keys,
    rename_positional,
    sum_where,
    table_profile,
)
from tally.operators.ordered import with_previous
from tally.plans.tables import ORDER_LOG, SHOPPERS, load
from tally.workspace import fresh_dir

DAY_SECONDS = 86_400


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ORDER_LOG)


def _delay(df: DataFrame):
    return seconds_between(df.order_date, df.loaded_at)


def order_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the log with their types, the column and row counts and NULLs per column."""
    return table_profile(_log(spark, data_dir))


ORDER_LOG_PROFILE_SQL = """
WITH t AS (
  SELECT count(*) AS n_rows,
         count(*) - count(order_id) AS n1, count(*) - count(order_date) AS n2,
         count(*) - count(customer_id) AS n3, count(*) - count(order_status) AS n4,
         count(*) - count(loaded_at) AS n5
  FROM shop_orders)
SELECT c.col_pos, c.column_name, c.data_type, 5 AS n_columns, t.n_rows,
       [t.n1, t.n2, t.n3, t.n4, t.n5][c.col_pos] AS n_nulls
FROM (VALUES
  (1, 'order_id', 'bigint'), (2, 'order_date', 'timestamp_ntz'), (3, 'customer_id', 'bigint'),
  (4, 'order_status', 'string'), (5, 'loaded_at', 'timestamp_ntz')) AS c(col_pos, column_name, data_type), t
""".strip()


def order_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the log, repeats and every status arrival included."""
    return _log(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


ORDER_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM shop_orders"


def order_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL customers, including ones missing from the master."""
    return _log(spark, data_dir).agg(F.count_distinct("customer_id").alias("n_customers"))


ORDER_DISTINCT_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS n_customers FROM shop_orders"


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status exactly as stored; NULL status is one group."""
    return group_count(_log(spark, data_dir), "order_status")


ORDER_STATUS_COUNTS_SQL = 'SELECT order_status, count(*) AS "count" FROM shop_orders GROUP BY 1'


def order_status_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct orders per status after trimming and upper-casing the status."""
    return (
        _log(spark, data_dir)
        .groupBy(clean_code("order_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))
    )


ORDER_STATUS_CLEAN_COUNTS_SQL = """
SELECT upper(trim(order_status, ' ')) AS status, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1
""".strip()


def order_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct customers, exact id sum and share of arrivals over a day late, one pass."""
    df = _log(spark, data_dir)
    late = df.loaded_at > df.order_date + F.expr("INTERVAL 24 HOURS")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        exact_sum("order_id").alias("id_sum"),
        F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_share"),
    )


ORDER_GLOBAL_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       sum(order_id)::DECIMAL(38,0) AS id_sum,
       avg(CASE WHEN loaded_at > order_date + INTERVAL 24 HOUR THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM shop_orders
""".strip()


def order_status_conditional_counts(
    spark: SparkSession, data_dir: str, status: str = "COMPLETE", hot_customer: int = 1
) -> DataFrame:
    """Rows and exact id sum of one status (sum NULL when none match), and its hot-customer rows.

    The source is not filtered: the measures are conditional, so several can share one pass.
    """
    df = _log(spark, data_dir)
    match = df.order_status == F.lit(status)
    return df.agg(
        count_where(match).alias("matched_rows"),
        sum_where(match, df.order_id.cast("decimal(38,0)")).alias("matched_id_sum"),
        count_where(match & (df.customer_id == F.lit(hot_customer))).alias("hot_rows"),
    )


ORDER_STATUS_CONDITIONAL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE order_status = 'COMPLETE') AS matched_rows,
       sum(CASE WHEN order_status = 'COMPLETE' THEN order_id END)::DECIMAL(38,0) AS matched_id_sum,
       count(*) FILTER (WHERE order_status = 'COMPLETE' AND customer_id = 1) AS hot_rows
FROM shop_orders
""".strip()


def order_conditional_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, with the customer shown only where the status is exactly PENDING_PAYMENT."""
    df = _log(spark, data_dir)
    return df.select(
        "order_id",
        "loaded_at",
        F.when(df.order_status == "PENDING_PAYMENT", df.customer_id).alias("pending_customer"),
    )


ORDER_CONDITIONAL_VALUE_SQL = """
SELECT order_id, loaded_at, CASE WHEN order_status = 'PENDING_PAYMENT' THEN customer_id END AS pending_customer
FROM shop_orders
""".strip()


def order_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by (order_id, loaded_at), all columns as stored."""
    return first_rows(_log(spark, data_dir), n, ["order_id", "loaded_at"])


ORDER_FIRST_ROWS_SQL = "SELECT * FROM shop_orders ORDER BY order_id, loaded_at LIMIT 5"

# The view the SQL summary reads; replaced on every run.
ORDER_LOG_VIEW = "order_log"

ORDER_LOG_SUMMARY_STATEMENT = f"""
SELECT count(*) AS n_rows,
       count(DISTINCT order_status) AS n_statuses,
       sum(CAST(order_id AS DECIMAL(38,0))) AS total_ids,
       avg(timestampdiff(MICROSECOND, order_date, loaded_at) / 1e6) AS avg_delay_s
FROM {ORDER_LOG_VIEW}
"""


def order_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct statuses, exact id sum and mean arrival delay by a SQL statement."""
    _log(spark, data_dir).createOrReplaceTempView(ORDER_LOG_VIEW)
    return spark.sql(ORDER_LOG_SUMMARY_STATEMENT)


ORDER_SQL_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT order_status) AS n_statuses,
       sum(order_id)::DECIMAL(38,0) AS total_ids,
       avg(date_diff('microsecond', order_date, loaded_at) / 1e6)::DOUBLE AS avg_delay_s
FROM shop_orders
""".strip()


def order_foreach_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit every row with a side effect on the executors; report rows and id sum seen."""
    return audit_table(_log(spark, data_dir), "order_id")


ORDER_FOREACH_AUDIT_SQL = "SELECT count(*) AS n_rows, sum(order_id)::DECIMAL(38,0) AS key_sum FROM shop_orders"


def double_order_id(record: dict) -> tuple:
    """Example per-record function: the order id and twice its value."""
    oid = record["order_id"]
    return (oid, None if oid is None else oid * 2)


def order_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a per-record Python function (id, id * 2) with a declared output schema."""
    return map_records(_log(spark, data_dir).select("order_id"), double_order_id, "id bigint, value bigint")


ORDER_MAP_ROWS_SQL = "SELECT order_id AS id, order_id * 2 AS value FROM shop_orders"


def order_rename_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick columns by name, attribute and expression, then rename all by position."""
    df = _log(spark, data_dir)
    picked = df.select("order_id", df.customer_id, F.expr("order_status"))
    return rename_positional(picked, ["id", "customer", "status"])


ORDER_RENAME_SELECT_SQL = "SELECT order_id AS id, customer_id AS customer, order_status AS status FROM shop_orders"


def order_labels(spark: SparkSession, data_dir: str, template: str = "order: %d") -> DataFrame:
    """Each order id put into a text template; a NULL id would read 'null'."""
    df = _log(spark, data_dir)
    return df.select("order_id", format_label(template, df.order_id).alias("label"))


ORDER_LABELS_SQL = "SELECT order_id, 'order: ' || order_id AS label FROM shop_orders"


def order_customer_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL customers of the log missing from the customer export, with their rows and orders."""
    return orphan_keys(
        _log(spark, data_dir),
        load(spark, data_dir, SHOPPERS),
        "customer_id",
        {"n_rows": F.count(F.lit(1)), "n_orders": F.count_distinct("order_id")},
    )


ORDER_CUSTOMER_ORPHANS_SQL = """
SELECT o.customer_id, count(*) AS n_rows, count(DISTINCT o.order_id) AS n_orders
FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)
GROUP BY 1
""".strip()


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct orders and first and last order date per customer (NULL one group)."""
    return (
        _log(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("order_id").alias("n_orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_orders GROUP BY 1
""".strip()


def order_status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct orders per calendar day of order_date and status as stored."""
    df = _log(spark, data_dir)
    return df.groupBy(F.to_date(df.order_date).alias("day"), "order_status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders")
    )


ORDER_STATUS_DAILY_COUNTS_SQL = """
SELECT order_date::DATE AS day, order_status, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1, 2
""".strip()


def order_status_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers per order month and status; no subtotals."""
    df = _log(spark, data_dir)
    month = F.trunc(F.to_date(df.order_date), "month").alias("month")
    return df.groupBy(month, "order_status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("n_customers")
    )


ORDER_STATUS_CUSTOMERS_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, order_status,
       count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM shop_orders GROUP BY 1, 2
""".strip()


def order_load_delay_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records reach the log, per status: mean and largest delay, rows over a day late."""
    df = _log(spark, data_dir)
    delay = _delay(df)
    return df.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
        count_where(delay > F.lit(DAY_SECONDS)).alias("late_rows"),
    )


ORDER_LOAD_DELAY_BY_STATUS_SQL = """
SELECT order_status, count(*) AS n_rows,
       avg(date_diff('microsecond', order_date, loaded_at) / 1e6)::DOUBLE AS avg_delay_s,
       max(date_diff('microsecond', order_date, loaded_at) / 1e6)::DOUBLE AS max_delay_s,
       count(*) FILTER (WHERE date_diff('microsecond', order_date, loaded_at) > 86400000000) AS late_rows
FROM shop_orders GROUP BY 1
""".strip()


def order_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct full row once, with how many times it occurs."""
    return distinct_with_copies(_log(spark, data_dir))


ORDER_DISTINCT_ROWS_SQL = """
SELECT order_id, order_date, customer_id, order_status, loaded_at, count(*) AS copies
FROM shop_orders GROUP BY ALL
""".strip()


def latest_order_states(df: DataFrame) -> DataFrame:
    """Per order id the most recently arrived record, plus how many versions were seen."""
    return latest_per_key(df, "order_id", "loaded_at", versions_name="n_versions")


def write_order_states(states: DataFrame, path: str) -> StructType:
    """Write a current-state table, partitioned by order month.

    Only the months present in ``states`` are replaced (dynamic partition overwrite), so a
    rerun on the same input leaves the table as it was and other months are never touched.

    The states come out of a shuffle on order id, so every task holds every month.  A rebalance
    on the month lets adaptive execution route each month to few tasks (splitting large months
    into advisory-sized pieces), so each month is written as a few well-sized files instead of
    one small file per task.  Returns the written schema, for reading the table back.
    """
    out = states.withColumn("order_month", F.trunc(F.to_date("order_date"), "month"))
    (
        out.hint("rebalance", "order_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_month")
        .parquet(path)
    )
    return out.schema


def read_order_states(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A current-state table written by ``write_order_states``, without its partition column.

    With the written ``schema`` an empty table (no partition folders yet) reads as zero rows.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).drop("order_month")


def order_latest_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current state of each order (latest arrival per order id) and return it."""
    path = out_dir or fresh_dir(spark, "order_latest_status")
    schema = write_order_states(latest_order_states(_log(spark, data_dir)), path)
    return read_order_states(spark, path, schema)


ORDER_LATEST_STATUS_SQL = """
SELECT order_id, order_date, customer_id, order_status, loaded_at, n_versions::INT AS n_versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY order_id) AS n_versions
  FROM shop_orders)
WHERE rn = 1
""".strip()


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers in one pass with a mergeable HLL sketch."""
    return _log(spark, data_dir).agg(approx_distinct("customer_id").alias("n_customers_est"))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per status."""
    df = _log(spark, data_dir)
    q = approx_quantiles(_delay(df), [0.5, 0.9, 0.99])
    return (
        df.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("order_status", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of the log's rows (with a customer), in bounded memory."""
    df = _log(spark, data_dir).where(F.col("customer_id").isNotNull())
    return heavy_hitters(df, "customer_id", min_share=0.01, max_error_share=0.001)


def order_moves(log: DataFrame) -> DataFrame:
    """Consecutive arrivals of each order: from_status, to_status, previous_at, loaded_at.

    Arrivals of an order are ordered by ``loaded_at``; exact repeats (same order and arrival
    time) are not moves, so they are collapsed first by a distinct that combines map-side: a
    storm of copies of one arrival becomes one row.  The previous arrival of each order then
    comes from ``with_previous``, which works day by day so that even an order with an enormous
    history is spread over several tasks.
    """
    arrivals = log.select("order_id", "loaded_at", "order_status").distinct()
    return with_previous(arrivals, "order_id", "loaded_at", ["order_status"]).select(
        "order_id",
        F.col("previous_order_status").alias("from_status"),
        F.col("order_status").alias("to_status"),
        F.col("previous_loaded_at").alias("previous_at"),
        "loaded_at",
    ).where(F.col("previous_at") < F.col("loaded_at"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses: consecutive arrivals of an order, counted per move.

    Statuses are compared as stored, NULL being a value; the moves are counted per
    (from, to) pair.
    """
    moves = order_moves(_log(spark, data_dir).select("order_id", "loaded_at", "order_status"))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


ORDER_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, loaded_at, order_status FROM shop_orders),
t AS (SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status,
             lag(loaded_at) OVER w AS previous_at
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM t WHERE previous_at IS NOT NULL GROUP BY 1, 2
""".strip()


def customer_state_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and ordering customers per customer state (trimmed, upper-cased).

    Orders whose customer is NULL or missing from the export count under a NULL state.  The
    log is first reduced to one row per customer (a partial aggregate, so the customer holding
    a tenth of the log is one row), then joined to one row per customer of the export.
    """
    per_customer = _log(spark, data_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
    states = (
        load(spark, data_dir, SHOPPERS)
        .select("customer_id", clean_code("customer_state").alias("state"))
        .distinct()
    )
    return (
        per_customer.join(states, "customer_id", "left")
        .groupBy("state")
        .agg(F.count("customer_id").alias("customers"), F.sum("n_rows").alias("n_rows"))
    )


CUSTOMER_STATE_ORDERS_SQL = """
WITH per AS (SELECT customer_id, count(*) AS n_rows FROM shop_orders GROUP BY 1),
s AS (SELECT DISTINCT customer_id, upper(trim(customer_state, ' ')) AS state FROM shoppers)
SELECT s.state, count(per.customer_id) AS customers, sum(per.n_rows)::BIGINT AS n_rows
FROM per LEFT JOIN s ON per.customer_id = s.customer_id GROUP BY 1
""".strip()


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders wait in each status: time from an arrival to the order's next arrival.

    Per status left (as stored, NULL a value): ``moves`` out of it, and the mean and longest
    wait in seconds.  An order's last status has no next arrival and counts no wait.
    """
    moves = order_moves(_log(spark, data_dir).select("order_id", "loaded_at", "order_status"))
    wait = seconds_between(F.col("previous_at"), F.col("loaded_at"))
    return moves.groupBy(F.col("from_status").alias("status")).agg(
        F.count(F.lit(1)).alias("moves"), F.avg(wait).alias("avg_wait_s"), F.max(wait).alias("max_wait_s")
    )


ORDER_STATUS_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT order_id, loaded_at, order_status FROM shop_orders),
t AS (SELECT lag(order_status) OVER w AS status, lag(loaded_at) OVER w AS previous_at, loaded_at
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT status, count(*) AS moves,
       avg(date_diff('microsecond', previous_at, loaded_at) / 1e6)::DOUBLE AS avg_wait_s,
       max(date_diff('microsecond', previous_at, loaded_at) / 1e6)::DOUBLE AS max_wait_s
FROM t WHERE previous_at IS NOT NULL GROUP BY 1
""".strip()
