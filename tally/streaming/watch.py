"""Orders that arrive soon after the customer's profile was changed, from two live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.sources.records import is_json_object
from tally.streaming.clock import event_time
from tally.streaming.ingest import CUSTOMER_PROFILE_SCHEMA
from tally.streaming.order_log import _trigger

PROFILE_ARRIVAL_SCHEMA = "line_no bigint, received_at timestamp_ntz, value string"
WATCH_SCHEMA = (
    "order_id bigint, loaded_at timestamp_ntz, profile_line bigint, customer_id bigint, "
    "order_status string, received_at timestamp_ntz"
)


def profile_line_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Profile lines arriving as Parquet files in ``inbox``, as a streaming DataFrame."""
    reader = spark.readStream.schema(PROFILE_ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def start_profile_watch(
    orders: DataFrame,
    profiles: DataFrame,
    target: str,
    checkpoint: str,
    within: str = "24 hours",
    late_by: str = "1 minute",
    spread: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Append to ``target`` each order record with each profile line that came less than ``within`` before it.

    ``orders`` is the order log and ``profiles`` the numbered profile lines, each in order of arrival but for
    ``late_by``.  Either may be read ahead of the other.  Order records equal in order_id and loaded_at are
    one record.  Lines that are not whole JSON objects, or name no customer, match nothing.

    Both sides are remembered only until the slower feed has passed the time in which they can match.  A
    customer's order records are shared between ``spread`` tasks, each of which holds the customer's
    profile lines, so one busy customer does not hold up a batch.  Time is cut into spans as long as
    ``within``: an order record meets only the lines of its own span and the one before, so a customer
    with many of both costs no more than what can match.
    """
    span = F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL {within})")
    key = ["order_id", "loaded_at", "ordered"]
    records = (
        orders.where("customer_id IS NOT NULL")
        .select("order_id", "loaded_at", "customer_id", "order_status", event_time("loaded_at").alias("ordered"))
        .withWatermark("ordered", late_by)
        .dropDuplicates(key)
        .withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(spread)).cast("int"))
        .withColumn("span", F.floor(F.unix_micros("ordered") / span))
    )
    profile = F.when(is_json_object("value"), F.from_json("value", CUSTOMER_PROFILE_SCHEMA))
    changes = (
        profiles.select(
            F.col("line_no").alias("profile_line"),
            "received_at",
            profile["customer_id"].alias("changed_id"),
            event_time("received_at").alias("changed"),
        )
        .where("changed_id IS NOT NULL")
        .withWatermark("changed", late_by)
        .withColumn("changed_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        .withColumn("first_span", F.floor(F.unix_micros("changed") / span))
        .withColumn("changed_span", F.explode(F.array("first_span", F.col("first_span") + 1)))
    )
    matches = records.join(
        changes,
        (F.col("customer_id") == F.col("changed_id"))
        & (F.col("part") == F.col("changed_part"))
        & (F.col("span") == F.col("changed_span"))
        & (F.col("ordered") >= F.col("changed"))
        & (F.col("ordered") < F.col("changed") + F.expr(f"INTERVAL {within}")),
    )
    writer = (
        matches.select("order_id", "loaded_at", "profile_line", "customer_id", "order_status", "received_at")
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_profile_watch(spark: SparkSession, target: str) -> DataFrame:
    """Each order record found so far beside the profile line that came before it."""
    return spark.read.schema(WATCH_SCHEMA).parquet(target)
