"""Readers that turn raw exports into typed tables."""

from tally.sources.delimited import (
    ORDER_LINE_FIELDS,
    LandedLines,
    land_lines,
    parse_lines_strict,
    quarantine_lines,
)
from tally.sources.files import (
    read_csv_declared,
    read_csv_with_header,
    parse_json_lines,
    read_json_lines,
    read_text_lines,
)
from tally.sources.inference import read_csv_headerless_inferred
from tally.sources.records import (
    bind_json_records,
    is_json_object,
    json_records_inferred,
    records_declared,
    range_table,
    records_inferred,
    records_keyed,
    records_scalar,
)

__all__ = [
    "ORDER_LINE_FIELDS",
    "LandedLines",
    "bind_json_records",
    "is_json_object",
    "json_records_inferred",
    "land_lines",
    "parse_lines_strict",
    "quarantine_lines",
    "read_csv_declared",
    "read_csv_headerless_inferred",
    "read_csv_with_header",
    "read_json_lines",
    "read_text_lines",
    "records_declared",
    "range_table",
    "records_inferred",
    "records_keyed",
    "records_scalar",
]
