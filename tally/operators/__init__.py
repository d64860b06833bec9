"""Table operators built on DataFrame aggregation, joins and Arrow-batched Python."""

from tally.operators.aggregates import (
    agg_by_spec,
    count_where,
    generated_sums,
    group_count,
    group_measures,
    rename_by_map,
    sum_where,
)
from tally.operators.dedup import distinct_with_copies, latest_per_key, repeated_keys
from tally.operators.ordered import with_previous
from tally.operators.profile import table_profile
from tally.operators.ranges import distinct_in_ranges, summarise_days
from tally.operators.reshape import (
    equality_flag,
    fields_per_row,
    first_rows,
    rename_positional,
    top_per_group,
)
from tally.operators.rowwise import audit_rows, audit_table, foreach_row, map_records
from tally.operators.validation import orphan_keys

__all__ = [
    "agg_by_spec",
    "audit_rows",
    "audit_table",
    "count_where",
    "distinct_in_ranges",
    "distinct_with_copies",
    "equality_flag",
    "fields_per_row",
    "first_rows",
    "foreach_row",
    "generated_sums",
    "group_count",
    "group_measures",
    "latest_per_key",
    "map_records",
    "orphan_keys",
    "rename_by_map",
    "rename_positional",
    "repeated_keys",
    "sum_where",
    "summarise_days",
    "table_profile",
    "top_per_group",
    "with_previous",
]
