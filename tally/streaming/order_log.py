"""Structured Streaming jobs over the order log as it arrives.

The log lands as Parquet files in an inbox folder; each job reads it with the file source
(which records the files it has taken in its checkpoint, so no file is read twice) and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off.

* ``start_status_counts``  - running rows per status, republished after every batch.
* ``start_latest_states``  - upsert of every batch into a current-state table keyed by order id.
* ``start_daily_counts``   - rows per order day.  A record is late when it arrives after its day's
  end plus an allowance; that follows from the record alone, so batching changes no count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators import latest_per_key
from tally.streaming.versions import new_version, publish, read_current

ORDER_LOG_SCHEMA = (
    "order_id bigint, order_date timestamp_ntz, customer_id bigint, order_status string, "
    "loaded_at timestamp_ntz"
)
STATE_SCHEMA = ORDER_LOG_SCHEMA + ", order_month date"


def order_log_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order log arriving as Parquet files in ``inbox``, as a streaming DataFrame."""
    reader = spark.readStream.schema(ORDER_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# --- running counts per status -----------------------------------------------------------------

def start_status_counts(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep rows-per-status over everything read so far.

    The counts live in the streaming state store (one row per status).  After each batch they become
    the current version of the table at ``target``, one row per status; ``read_status_counts`` reads
    it.  A batch replayed after a restart publishes the same counts again.
    """
    writer = (
        stream.groupBy("order_status")
        .count()
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: publish(batch, target, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_status_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current rows per status.  A target belongs to one checkpoint."""
    return read_current(spark, target, "order_status string, count bigint")


# --- current state per order -------------------------------------------------------------------

MONTHS_SCHEMA = "order_month date, folder string"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", F.trunc(F.to_date("order_date"), "month"))


def _read_months(spark: SparkSession, folders: dict) -> DataFrame:
    """The stored states of the given months, each from the folder that holds its current copy."""
    parts = [
        spark.read.schema(STATE_SCHEMA)
        .parquet(folder)
        .where(F.col("order_month").isin([month for month, held in folders.items() if held == folder]))
        for folder in sorted(set(folders.values()))
    ]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], STATE_SCHEMA))


def merge_latest_states(batch: DataFrame, target: str, batch_id: int) -> None:
    """Merge one batch into the current-state table at ``target``.

    An order keeps its order date, so its records share an order month, and only the months present
    in the batch are read and merged (latest ``loaded_at`` wins).  The merged months go to a new
    folder; a small table of where each month lies then makes them current.  A batch merges with
    what was current before it, so one that stopped half-way or is replayed gives the same table.
    """
    spark = batch.sparkSession
    fresh = _with_month(batch)
    # A batch spans a bounded set of calendar months: this list is small whatever the data size.
    months = [r[0] for r in fresh.select("order_month").distinct().collect()]
    if not months:
        return
    folders = dict(map(tuple, read_current(spark, f"{target}/months", MONTHS_SCHEMA, before=batch_id).collect()))
    stored = _read_months(spark, {month: folders[month] for month in months if month in folders})
    merged = new_version(f"{target}/states", batch_id)
    (
        latest_per_key(stored.unionByName(fresh), "order_id", "loaded_at")
        .hint("rebalance", "order_month")
        .write.partitionBy("order_month")
        .parquet(merged)
    )
    folders |= dict.fromkeys(months, merged)
    publish(spark.createDataFrame(list(folders.items()), MONTHS_SCHEMA), f"{target}/months", batch_id)


def read_states(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table without its partition column."""
    folders = dict(map(tuple, read_current(spark, f"{target}/months", MONTHS_SCHEMA).collect()))
    return _read_months(spark, folders).drop("order_month")


def start_latest_states(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each arriving batch into the current-state table at ``target``."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_latest_states(batch, target, batch_id)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# --- finalised daily counts --------------------------------------------------------------------

DAILY_SCHEMA = "day date, n_rows bigint, n_late bigint, closes timestamp_ntz, latest timestamp_ntz"


def start_daily_counts(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    allowance_days: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Count rows per order day, without records that come too late, in the table at ``target``.

    A day closes ``allowance_days`` after its end.  A record that arrives at or after that moment is
    late: it is counted in ``n_late`` and never in ``n_rows``.  A day is closed, and its count final,
    once any record has arrived after that moment.  The state is one row per day.
    """
    day = F.to_date("order_date")
    closes = F.date_add(day, allowance_days + 1).cast("timestamp_ntz")
    on_time = F.col("loaded_at") < closes
    counts = stream.groupBy(day.alias("day"), closes.alias("closes")).agg(
        F.count_if(on_time).alias("n_rows"), F.count_if(~on_time).alias("n_late"), F.max("loaded_at").alias("latest")
    )
    writer = (
        counts.select("day", "n_rows", "n_late", "closes", "latest")
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: publish(batch, target, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_daily_counts(spark: SparkSession, target: str, at_end: bool = False) -> DataFrame:
    """Days with records that count: day, n_rows.

    Only closed days, whose counts are final, unless the log has come to its end.
    """
    newest = F.max("latest").over(Window.partitionBy())  # over one row per day
    days = read_current(spark, target, DAILY_SCHEMA).withColumn("closed", F.col("closes") <= newest).where("n_rows > 0")
    return (days if at_end else days.where("closed")).select("day", "n_rows")


def read_late_counts(spark: SparkSession, target: str) -> DataFrame:
    """Days with records that came too late: day, n_late."""
    return read_current(spark, target, DAILY_SCHEMA).where("n_late > 0").select("day", "n_late")
