"""The arriving user events grouped into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.streaming.clock import event_time
from tally.streaming.order_log import _trigger

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint"


def event_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """User events arriving as Parquet files in ``inbox``, as a streaming DataFrame."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def start_sessions(
    events: DataFrame,
    target: str,
    checkpoint: str,
    gap: str = "4 hours",
    late_by: str = "1 millisecond",
    available_now: bool = True,
) -> StreamingQuery:
    """Append each user's session of ``events`` (event_id, ts, user_id) to ``target`` once it is closed.

    A session goes on while each event comes at most ``gap`` after the one before it.  It closes when
    newer events of any user show that nothing more can join it.  Events may arrive out of order by up
    to ``late_by``; later ones are dropped.  ``n_events`` counts distinct event ids, so repeated rows
    change nothing.

    A row without a user belongs to no session and only moves time on.  Send one when the site is quiet,
    or, later than the last event by more than ``gap`` and ``late_by``, to close the last sessions when the
    log has come to its end.

    The state holds the open sessions with their event ids, so its size follows how many events are in
    open sessions, not how long the stream has run.
    """
    timed = events.withColumn("moment", event_time("ts")).withWatermark("moment", late_by)
    # The condition names the watermark's column: Spark would move one on the user alone below the
    # watermark, where the rows without a user could no longer move it.
    users = timed.where(F.when(F.col("user_id").isNotNull(), F.col("moment")).isNotNull())
    sessions = users.groupBy("user_id", F.session_window("moment", gap)).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.size(F.collect_set("event_id")).cast("bigint").alias("n_events"),
    )
    writer = (
        sessions.select("user_id", "session_start", "session_end", "n_events")
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The closed sessions, one row each."""
    return spark.read.schema(SESSION_SCHEMA).parquet(target)
