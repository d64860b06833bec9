"""Continuous file ingest: order text lines and customer profile JSON Lines.

Both use the file source and the Parquet file sink, which together give exactly-once output
across stops and restarts: the source logs which files each batch took, and the sink commits a
batch's files in its own metadata log only once, so readers of the output folder never see a
half-written or replayed batch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.sources.files import parse_json_lines
from tally.sources.delimited import ORDER_LINE_FIELDS, LandedLines, landing_rows, parse_lines_strict

# The nested customer profile as declared.
CUSTOMER_PROFILE_SCHEMA = (
    "customer_id bigint, fullname struct<firstname:string,lastname:string>, city string"
)


def _source(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def start_order_text_ingest(
    spark: SparkSession,
    inbox: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving order text files strictly; good rows and bad lines land in ``target``.

    The output is partitioned by ``ok`` exactly like the batch load, so ``landed_order_text``
    reads typed rows and the quarantine from it.
    """
    lines = _source(spark, max_files_per_trigger).text(inbox)
    out = landing_rows(parse_lines_strict(lines, ORDER_LINE_FIELDS))
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("ok")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target)


def landed_order_text(spark: SparkSession, target: str) -> LandedLines:
    """The ingest's output folder as typed rows, quarantine and counts."""
    schema = spark.createDataFrame(
        [], "line string, order_id bigint, order_date string, customer_id bigint, order_status string, ok boolean"
    ).schema
    return LandedLines(path=target, fields=[n for n, _ in ORDER_LINE_FIELDS], schema=schema)


def start_profile_ingest(
    spark: SparkSession,
    inbox: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving JSON Lines profiles to ``target`` under the declared nested schema."""
    profiles = parse_json_lines(_source(spark, max_files_per_trigger).text(inbox), CUSTOMER_PROFILE_SCHEMA)
    writer = profiles.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target)
