"""Tables from records: positional tuples, bare scalars, and key-value (JSON object) records.

Positional and scalar records arrive as a distributed collection (an ``RDD``) of Python values,
as a hand-written producer would emit them; these necessarily pass through Python workers once.
Key-value records arrive as JSON text in a column and are bound entirely on the JVM.
"""

from __future__ import annotations

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType


def records_inferred(spark: SparkSession, records: RDD, names: list[str]) -> DataFrame:
    """Positional records with the given column names; types inferred from the values.

    Python ``int`` becomes ``bigint``, ``str`` becomes ``string``; NULLs stay NULL.  Types follow from
    all records: numbers beside text are text, integers beside fractions are an error, and so is a
    column of NULLs only.
    """
    return spark.createDataFrame(records, list(names), samplingRatio=1.0)


def records_declared(spark: SparkSession, records: RDD | list, schema: StructType | str) -> DataFrame:
    """Positional records bound to a declared schema (DDL text or ``StructType``).

    Every record is checked against the schema, so a wrong arity or type fails the job rather
    than producing a silent row.  Empty input gives a typed table with zero rows.
    """
    return spark.createDataFrame(records, schema, verifySchema=True)


def records_scalar(spark: SparkSession, values: RDD | list, value_type: DataType | str | None) -> DataFrame:
    """Bare scalars as a one-column table named ``value`` of the declared atomic type.

    The type must be given: bare values carry no field names to infer a table from.
    """
    if value_type is None:
        raise ValueError("a declared atomic type is required to build a table from bare values")
    if isinstance(value_type, str):
        value_type = _atomic_type(spark, value_type)
    if not isinstance(value_type, AtomicType):
        raise ValueError(f"not an atomic type: {value_type!r}")
    return spark.createDataFrame(values, value_type, verifySchema=True)


def records_keyed(spark: SparkSession, records: RDD | list, schema: StructType | str | None = None) -> DataFrame:
    """Dict records bound by key.

    With a declared schema the columns follow the schema: a missing key is NULL and an extra key
    is dropped.  Without one the columns are the keys of all records in alphabetical order, with
    types inferred from all values; a dict holding lists gives one row of array cells.
    """
    if schema is None:
        inferred = spark.createDataFrame(records, samplingRatio=1.0)
        return inferred.select(*[F.col(f"`{name}`") for name in sorted(inferred.columns)])
    return spark.createDataFrame(records, schema, verifySchema=True)


def range_table(spark: SparkSession, start: int, end: int, step: int = 1, partitions: int | None = None) -> DataFrame:
    """Integers from ``start`` up to but excluding ``end`` as column ``id``, generated in parallel."""
    return spark.range(start, end, step, numPartitions=partitions)


def _atomic_type(spark: SparkSession, ddl: str) -> DataType:
    # A one-field DDL parses in the JVM; take the field's type.
    return spark.createDataFrame([], f"value {ddl}").schema["value"].dataType


def is_json_object(text: Column | str) -> Column:
    """True when the text is one whole JSON object, with nothing but white space around it.

    The text must be valid both as the only element of an array and as the only value of an object.
    No text that is cut short, or that closes the one or the other early, is valid in both.
    """
    c = F.col(text) if isinstance(text, str) else text
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "a string", strict)["a"]
    return F.coalesce((F.size(listed) == 1) & held.isNotNull() & c.rlike(r"\A\s*\{"), F.lit(False))


def bind_json_records(payload: Column | str, schema: StructType | str) -> Column:
    """Bind a JSON object text to a declared struct by key.

    Key order does not matter, extra keys are dropped, missing keys and JSON nulls are NULL,
    and a value of the wrong JSON type (an age written as a string) is NULL.  Text that is not
    a JSON object gives a struct of NULLs.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})


def infer_json_record_columns(df: DataFrame, payload: str) -> list[tuple[str, str]]:
    """The union of keys over all JSON-object payloads, sorted, each with an inferred type.

    A key whose non-null values are all JSON integers is ``bigint``; any other mix is ``string``.
    One aggregation with one row per distinct key, which is bounded by the schema's width.
    """
    fields = F.try_parse_json(F.col(payload)).try_cast("map<string,variant>")
    entries = (
        df.where(is_json_object(payload))
        .select(F.explode(fields))
        .select("key", F.schema_of_variant(F.col("value")).alias("t"))
        .groupBy("key")
        .agg(F.bool_and(F.when(F.col("t") != "VOID", F.col("t") == "BIGINT")).alias("integers"))
    )
    return sorted((row["key"], "bigint" if row["integers"] else "string") for row in entries.collect())


def json_records_inferred(df: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    """Valid JSON-object payloads as columns inferred from their keys, in alphabetical order.

    Payloads that are not JSON objects are skipped.  ``string`` columns hold the value's text,
    so 30 and "30" both read '30'.  ``keep`` columns (such as a record id) come first.
    """
    columns = infer_json_record_columns(df, payload)
    v = F.try_parse_json(F.col(payload))
    out = [F.col(k) for k in keep]
    for key, type_name in columns:
        path = "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"
        out.append(F.try_variant_get(v, path, type_name).alias(key))
    return df.where(is_json_object(payload)).select(*out)
