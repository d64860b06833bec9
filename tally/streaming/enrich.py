"""The arriving order log without redelivered records, with where each customer lives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.streaming.order_log import ORDER_LOG_SCHEMA, _trigger

ENRICHED_SCHEMA = ORDER_LOG_SCHEMA + ", customer_known boolean, customer_city string, customer_state string"


def start_enriched_orders(
    stream: DataFrame,
    shoppers: DataFrame,
    target: str,
    checkpoint: str,
    redelivered_within: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new record of ``stream`` to the table at ``target``, with its customer's city and state.

    Records equal in order_id and loaded_at are one record, in whichever batches they come.  The stream's
    state remembers both values of every record.  For a log that never ends, ``redelivered_within`` (such
    as "7 days") bounds that state; a record that arrives later than that after newer ones is then dropped.
    The Parquet sink commits each batch once, so stops and replays change nothing.
    """
    key = ["order_id", "loaded_at"]
    if redelivered_within:
        timed = stream.withColumn("event_time", F.col("loaded_at").cast("timestamp"))
        records = timed.withWatermark("event_time", redelivered_within).dropDuplicatesWithinWatermark(key).drop("event_time")
    else:
        records = stream.dropDuplicates(key)
    homes = shoppers.select("customer_id", "customer_city", "customer_state").distinct().withColumn("known", F.lit(True))
    enriched = records.join(homes, "customer_id", "left").select(
        *stream.columns, F.coalesce("known", F.lit(False)).alias("customer_known"), "customer_city", "customer_state"
    )
    writer = enriched.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_enriched_orders(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ENRICHED_SCHEMA).parquet(target)
