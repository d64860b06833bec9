"""File scans: CSV with or without a header, JSON Lines, plain text.

Reading options are stated explicitly rather than left to defaults, because the defaults differ
between reading and writing (CSV writers trim spaces by default, readers do not) and because a
data team must be able to see what a load does to each value:

* text is kept verbatim: no trimming, case folding or Unicode normalisation;
* an empty unquoted CSV field is NULL, a quoted field may hold commas;
* under a declared schema a field that does not parse as its type is NULL while the other fields
  of its line are kept (Spark's PERMISSIVE mode with partial results);
* a JSON line that is not a whole JSON object gives an all-NULL row, never a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tally.sources.records import is_json_object

# Options shared by every CSV read: keep the text of each field exactly as written, and read
# quotes the RFC 4180 way (a quote inside a quoted field is doubled; backslashes are literal).
CSV_VERBATIM = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "false",
}


#: A date, with or without a time of day and a zone.
DATE_AND_TIME = r"\A\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s?(Z|UTC|[+-]\d{2}:?\d{2})?)?\z"


def read_csv_with_header(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """CSV whose first line names the columns; types inferred from every value when asked.

    Inference scans the files once before the query runs.  Integers that fit 32 bits are
    ``int``, wider ones ``bigint``; a column with any non-numeric text is ``string``.
    """
    return (
        spark.read.options(**CSV_VERBATIM)
        .option("header", "true")
        .option("inferSchema", "true" if infer_types else "false")
        .csv(path)
    )


def declared_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    """A schema given as DDL text or ``StructType``, as a ``StructType``."""
    return schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema


def read_csv_declared(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """CSV bound by position to a declared schema (DDL or ``StructType``); no inference pass.

    Missing trailing fields are NULL and extra fields are dropped.  A ``date`` column accepts
    text carrying a time of day and keeps the calendar date.  Date and timestamp fields are
    read as text and converted with ``try_cast``: that accepts the same values as the CSV
    reader's own lenient date parsing, without its per-value exception on every timestamp
    that reaches a date field.
    """
    declared = declared_struct(spark, schema)
    temporal = (DateType, TimestampType, TimestampNTZType)
    as_text = StructType(
        [
            StructField(f.name, StringType(), f.nullable) if isinstance(f.dataType, temporal) else f
            for f in declared.fields
        ]
    )
    raw = (
        spark.read.options(**CSV_VERBATIM)
        .option("header", "true" if header else "false")
        .schema(as_text)
        .csv(path)
    )
    # a cast alone would take a bare year for its first day, and any text after a date for a time
    dated = {f.name: F.when(F.col(f.name).rlike(DATE_AND_TIME), F.col(f.name)) for f in declared.fields}
    return raw.select(
        *[
            dated[f.name].try_cast(f.dataType).alias(f.name) if isinstance(f.dataType, temporal) else F.col(f.name)
            for f in declared.fields
        ]
    )


def parse_json_lines(lines: DataFrame, schema: StructType | str, line_col: str = "value") -> DataFrame:
    """Bind JSON text lines to a declared, possibly nested schema.

    Keys are matched by exact name and extra keys are ignored; a missing key or JSON null is
    NULL, a missing inner key a NULL inner field.  A value of the wrong JSON type is NULL with
    the rest of its line kept.  A line that is not a complete JSON object (for instance one cut
    short) gives an all-NULL row, as does a blank line: fields read before a break are not kept.
    """
    fields = declared_struct(lines.sparkSession, schema)
    text = F.col(line_col)
    parsed = F.when(is_json_object(text), F.from_json(text, fields, {"mode": "PERMISSIVE"}))
    return lines.select(parsed.alias("parsed")).select(*[F.col("parsed")[f.name].alias(f.name) for f in fields.fields])


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines files under a declared schema, with the rules of ``parse_json_lines``."""
    return parse_json_lines(spark.read.text(path), schema)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One string row per line (column ``value``), line breaks removed, blank lines kept."""
    return spark.read.text(path)
