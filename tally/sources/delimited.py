"""Strict parsing of delimited text lines into a typed table, with bad lines set aside.

This is the text-to-table path of a hand-rolled loader, done as one projection: split each line
on a literal delimiter (quotes have no meaning), then convert each field by position.  A line is
*good* when it has at least as many fields as the schema and every numeric field is written
exactly; anything else, blank lines included, is *bad* and keeps only its text.  Later fields are
ignored.  Unlike the CSV reader nothing is silently turned into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.functions.numbers import SIGNED_DIGITS, strict_long
from tally.functions.text import split_literal

# The order export: order_id, order_date (kept as text), customer_id, order_status.
ORDER_LINE_FIELDS = [
    ("order_id", "bigint"),
    ("order_date", "string"),
    ("customer_id", "bigint"),
    ("order_status", "string"),
]


def _strict_field(raw: Column, type_name: str) -> Column:
    if type_name in ("bigint", "long"):
        return strict_long(raw)
    if type_name in ("int", "integer"):
        return F.when(raw.rlike(SIGNED_DIGITS), raw.try_cast("int"))
    if type_name == "string":
        return raw
    raise ValueError(f"unsupported field type for strict parsing: {type_name}")


def parse_lines_strict(
    lines: DataFrame,
    fields: list[tuple[str, str]],
    separator: str = ",",
    line_col: str = "value",
) -> DataFrame:
    """Columns: ``line``, one column per field (NULL on bad lines), and ``ok``.

    ``fields`` is a list of ``(name, type)`` with types ``bigint``, ``int`` or ``string``.
    """
    parts = split_literal(line_col, separator)
    ok = F.size(parts) >= F.lit(len(fields))
    typed = []
    for i, (name, type_name) in enumerate(fields):
        value = _strict_field(F.get(parts, i), type_name)
        if type_name != "string":
            ok = ok & value.isNotNull()
        typed.append((name, value))
    return lines.select(
        F.col(line_col).alias("line"),
        *[F.when(ok, v).alias(n) for n, v in typed],
        ok.alias("ok"),
    )


@dataclass
class LandedLines:
    """A parsed load written once: good rows and quarantined lines share one folder."""

    path: str
    fields: list[str]
    schema: StructType
    # Line counts observed while the load was written (None when read from an existing folder).
    good_lines: int | None = None
    bad_lines: int | None = None

    def _read(self, spark: SparkSession) -> DataFrame:
        # The declared schema lets an empty load (no partition folders) read back as zero rows.
        return spark.read.schema(self.schema).parquet(self.path)

    def good(self, spark: SparkSession) -> DataFrame:
        """The typed rows of good lines."""
        return self._read(spark).where(F.col("ok")).select(*self.fields)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The text of every bad line, once per occurrence."""
        return self._read(spark).where(~F.col("ok")).select("line")

    def counts(self, spark: SparkSession) -> DataFrame:
        """One row: ``good_lines`` and ``bad_lines``."""
        df = self._read(spark)
        return df.agg(
            F.count_if(F.col("ok")).alias("good_lines"),
            F.count_if(~F.col("ok")).alias("bad_lines"),
        )


def landing_rows(parsed: DataFrame) -> DataFrame:
    """A ``parse_lines_strict`` result as it is landed: typed fields for good lines, the text for
    bad ones, and ``ok`` to partition by."""
    fields = [c for c in parsed.columns if c not in ("line", "ok")]
    return parsed.select(F.when(~F.col("ok"), F.col("line")).alias("line"), *fields, "ok")


def quarantine_lines(parsed: DataFrame, path: str) -> int:
    """Write only the bad lines of a ``parse_lines_strict`` result (column ``line``) to ``path``
    and return how many there were (observed during the write).

    For jobs that use the good rows directly instead of landing them; ``path`` must be new.
    """
    seen = Observation("quarantined lines")
    bad = parsed.where(~F.col("ok")).select("line").observe(seen, F.count(F.lit(1)).alias("n"))
    bad.write.mode("errorifexists").parquet(path)
    return seen.get["n"]


def land_lines(parsed: DataFrame, path: str) -> LandedLines:
    """Write a ``parse_lines_strict`` result in one pass, partitioned into good and bad lines.

    Good rows keep their typed columns and drop the text; bad lines keep only the text.  One scan
    of the source feeds both outputs, and the good and bad line counts are observed during the
    same write.  ``path`` must be a new folder; an existing one is an error, never overwritten.
    """
    fields = [c for c in parsed.columns if c not in ("line", "ok")]
    out = landing_rows(parsed)
    seen = Observation("landed lines")
    counted = out.observe(
        seen, F.count_if(F.col("ok")).alias("good"), F.count_if(~F.col("ok")).alias("bad")
    )
    counted.write.mode("errorifexists").partitionBy("ok").parquet(path)
    counts = seen.get
    return LandedLines(
        path=path, fields=fields, schema=out.schema, good_lines=counts["good"], bad_lines=counts["bad"]
    )
