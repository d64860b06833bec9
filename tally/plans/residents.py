"""Jobs over key-value resident records: JSON object text bound to columns by key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.plans.tables import RESIDENTS, load
from tally.sources import bind_json_records, is_json_object, json_records_inferred
from tally.workspace import fresh_dir

logger = logging.getLogger(__name__)

# The declared record schema; keys are matched by name, in any order.
RESIDENT_SCHEMA = "name string, age int, city string"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, RESIDENTS)


def bind_residents(records: DataFrame) -> DataFrame:
    """record_id and the declared fields, plus ``valid`` (payload is a JSON object) and the payload."""
    valid = is_json_object("payload")
    bound = F.when(valid, bind_json_records("payload", RESIDENT_SCHEMA))
    return records.select("record_id", "payload", valid.alias("valid"), bound.alias("bound")).select(
        "record_id",
        *[F.col("bound")[f].alias(f) for f in ("name", "age", "city")],
        "valid",
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
    )


def land_residents(records: DataFrame, path: str) -> str:
    """Write bound records and the quarantine of unparsable payloads in one pass.

    The folder is partitioned by ``valid``: every record appears once, and only the records
    under ``valid=false`` keep their payload text for inspection.  ``path`` must be a new
    folder; an existing one is an error, never overwritten.
    """
    seen = Observation("resident landing")
    bound = bind_residents(records).observe(
        seen, F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("quarantined")
    )
    bound.write.mode("errorifexists").partitionBy("valid").parquet(path)
    counts = seen.get
    logger.info("resident records landed at %s: %d, quarantined %d", path, counts["records"], counts["quarantined"])
    return path


# The landing's schema, so an empty landing (no partition folders) reads back as zero rows.
LANDED_RESIDENT_SCHEMA = "record_id bigint, name string, age int, city string, payload string, valid boolean"


def landed_residents(spark: SparkSession, path: str) -> DataFrame:
    """Every bound record of a landing folder: record_id, name, age, city."""
    return spark.read.schema(LANDED_RESIDENT_SCHEMA).parquet(path).select("record_id", "name", "age", "city")


def resident_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined records of a landing folder with their payload text."""
    landing = spark.read.schema(LANDED_RESIDENT_SCHEMA).parquet(path)
    return landing.where(~F.col("valid")).select("record_id", "payload")


def resident_records_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records bound by key to (name, age, city); unparsable payloads quarantined."""
    path = land_residents(_records(spark, data_dir), out_dir or fresh_dir(spark, "resident_records"))
    return landed_residents(spark, path)


RESIDENT_RECORDS_LOAD_SQL = """
SELECT record_id, j->>'name' AS name,
       CASE WHEN json_type(j, 'age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'age' AS INTEGER) END AS age,
       j->>'city' AS city
FROM (SELECT record_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS j FROM resident_records)
""".strip()


def resident_records_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with columns inferred from their keys, in alphabetical order."""
    return json_records_inferred(_records(spark, data_dir), "payload", keep=["record_id"])


def resident_city_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents, residents with an age, and mean age per city of the bound records.

    Aggregates the binding directly (one scan, one shuffle on city); unparsable payloads count
    under a NULL city.
    """
    bound = bind_residents(_records(spark, data_dir))
    return bound.groupBy("city").agg(
        F.count(F.lit(1)).alias("residents"),
        F.count("age").alias("with_age"),
        F.avg("age").alias("avg_age"),
    )


RESIDENT_CITY_AGES_SQL = f"""
SELECT city, count(*) AS residents, count(age) AS with_age, avg(age)::DOUBLE AS avg_age
FROM ({RESIDENT_RECORDS_LOAD_SQL}) GROUP BY 1
""".strip()
