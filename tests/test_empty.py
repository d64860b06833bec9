import os

import pytest

from tally.__main__ import available_jobs

TABLES = ["shoppers", "shopper_json", "shop_orders", "order_text", "exam_marks", "resident_records", "seq_bounds"]
TABLES += ["profile_arrivals", "counter_cards", "embeddings", "events"]
TABLES += ["part", "supplier", "customer", "orders", "lineitem", "nation", "region"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    """Every table with its schema and no rows."""
    target = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        src = spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
        spark.createDataFrame([], src.schema).write.parquet(os.path.join(target, f"{t}.parquet"))
    return target


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_every_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = available_jobs()[name](spark, empty_dir).collect()
    one_row = {
        "order_row_count": (0,),
        "order_distinct_customers": (0,),
        "order_global_summary": (0, 0, None, None),
        "marks_summary": (0, 0, None, None),
        "marks_conditional_total": (None,),
        "order_status_conditional_counts": (0, None, 0),
        "order_sql_summary": (0, 0, None, None),
        "order_foreach_audit": (0, 0),
        "approx_distinct_customers": (0.0,),
    }
    if name in one_row:
        assert [tuple(r) for r in rows] == [one_row[name]]
    elif name in ("order_log_profile", "marks_null_profile"):
        assert rows and all(r.n_rows == 0 for r in rows)
    else:
        assert rows == []
