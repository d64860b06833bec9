import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions import checked_sequence, lenient_number, split_literal, strict_long

# Text drawn mostly from characters that matter to number parsing.
number_text = st.text(alphabet="0123456789+-.eE _dx\t", max_size=12)


def python_lenient(t):
    if t is None:
        return None
    s = t.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return float(s)
    return None


def python_strict(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_number_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", lenient_number("t").alias("lenient"), strict_long("t").alias("strict")).collect()
    for r in got:
        assert r.lenient == python_lenient(r.t), r
        assert r.strict == python_strict(r.t), r


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.integers(-20, 60))] * 2, st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=30))
def test_sequences_match_python(spark, bounds):
    df = spark.createDataFrame(bounds, "lo long, hi long, step long")
    for r in df.select("lo", "hi", "step", checked_sequence("lo", "hi", "step").alias("s")).collect():
        lo, hi, step = r.lo, r.hi, r.step
        if lo is None or hi is None or step is None:
            want = None
        elif lo == hi:
            want = [lo]
        elif step == 0 or (hi > lo) != (step > 0):
            want = None
        else:
            want = list(range(lo, hi + (1 if step > 0 else -1), step))
        assert r.s == want, r


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab,."|\\ ', max_size=10), min_size=1, max_size=20), st.sampled_from([",", ".", "|", "\\"]))
def test_literal_split_matches_python(spark, lines, sep):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    for r in df.select("v", split_literal(F.col("v"), sep).alias("parts")).collect():
        assert r.parts == r.v.split(sep)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a,b", "", "x,,y,", "q", ",", "a,b,c,d"]), min_size=1, max_size=30),
       st.integers(1, 4))
def test_fields_per_row_matches_python(spark, lines, chunk):
    from collections import Counter

    from tally.operators import fields_per_row

    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = sorted(tuple(r) for r in fields_per_row(df, chunk=chunk).collect())
    want = sorted(
        (line, occ, pos, field)
        for line, n in Counter(lines).items()
        for occ in range(1, n + 1)
        for pos, field in enumerate(line.split(","))
    )
    assert got == want


# Change-log rows: (key, version, status) with repeats, NULL statuses and several versions per key.
log_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 5), st.sampled_from(["A", "B", None])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(log_rows)
def test_change_log_operators_match_python(spark, rows):
    from collections import Counter, defaultdict

    from tally.operators import distinct_with_copies, latest_per_key, repeated_keys

    # Rows equal in (key, version) are copies, as in an arrival log: give each such pair one status.
    status_of = {}
    for k, v, s in rows:
        status_of.setdefault((k, v), s)
    rows = [(k, v, status_of[(k, v)]) for k, v, _ in rows]
    df = spark.createDataFrame(rows, "k long, v long, s string")

    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    want_latest = {k: (max(rs, key=lambda r: r[1]), len({r[1] for r in rs})) for k, rs in by_key.items()}
    got_latest = {r.k: ((r.k, r.v, r.s), r.n) for r in latest_per_key(df, "k", "v", "n").collect()}
    assert got_latest == want_latest

    got_copies = {(r.k, r.v, r.s): r.copies for r in distinct_with_copies(df).collect()}
    assert got_copies == dict(Counter(rows))

    got_repeats = {r.k: (r.copies, r.identical) for r in repeated_keys(df, "k").collect()}
    want_repeats = {k: (len(rs), len(set(rs)) == 1) for k, rs in by_key.items() if len(rs) > 1}
    assert got_repeats == want_repeats


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.integers(1, 20)), min_size=1, max_size=40),
    st.lists(st.integers(1, 8), max_size=8),
)
def test_orphans_match_python(spark, facts, master):
    from tally.operators import orphan_keys

    f = spark.createDataFrame(facts, "customer_id long, order_id long")
    m = spark.createDataFrame([(x,) for x in master], "customer_id long")
    got = orphan_keys(f, m, "customer_id", {"n_rows": F.count(F.lit(1)), "n_orders": F.count_distinct("order_id")})
    known = set(master)
    want = {}
    for c, o in facts:
        if c is not None and c not in known:
            n, orders = want.get(c, (0, set()))
            want[c] = (n + 1, orders | {o})
    assert sorted(tuple(r) for r in got.collect()) == sorted((c, n, len(o)) for c, (n, o) in want.items())


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["N", "S", None]), st.one_of(st.none(), st.integers(0, 5))),
             min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_top_per_group_matches_python(spark, rows, k):
    from collections import defaultdict

    from tally.operators import top_per_group

    data = [(i, g, m) for i, (g, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, m int")
    got = sorted(
        (r.g or "", r.rank, r.id) for r in top_per_group(df, ["g"], [F.desc_nulls_last("m"), F.asc("id")], k).collect()
    )
    groups = defaultdict(list)
    for i, g, m in data:
        groups[g].append((i, m))
    want = []
    for g, members in groups.items():
        ordered = sorted(members, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        want += [(g or "", rank, i) for rank, (i, _) in enumerate(ordered[:k], start=1)]
    assert got == sorted(want)
