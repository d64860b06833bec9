"""Jobs over the gradebook (``exam_marks``): one row per student.

Names repeat across students and one sirname holds about a fifth of the rows, so every grouped
job relies on partial aggregation; ``count_distinct`` is planned by Spark as an extra
aggregation on (key, value) pairs, which spreads a hot sirname over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import (
    array_cell,
    checked_add,
    checked_multiply,
    concat_strict,
    is_non_numeric,
    lenient_add,
    lenient_multiply,
    lenient_number,
)
from tally.operators import (
    agg_by_spec,
    approx_distinct,
    approx_quantiles,
    equality_flag,
    generated_sums,
    group_count,
    group_measures,
    rename_by_map,
    sum_where,
    table_profile,
    top_per_group,
)
from tally.plans.tables import GRADEBOOK, load


def _marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, GRADEBOOK)


# --- summary in three syntaxes -------------------------------------------------------------

def summary_columns(df: DataFrame) -> DataFrame:
    """Rows, distinct names, total marks and average grade with the column API."""
    return df.select(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_distinct("name").alias("unique_name"),
        F.sum("marks").alias("tot_marks"),
        F.avg("grade").alias("avg_grade"),
    )


# The same summary as SQL fragments and as a statement over a view.
SUMMARY_FRAGMENTS = [
    "count(*) AS row_cnt",
    "count(DISTINCT name) AS unique_name",
    "sum(marks) AS tot_marks",
    "avg(grade) AS avg_grade",
]

GRADEBOOK_VIEW = "gradebook"


def summary_fragments(df: DataFrame) -> DataFrame:
    """The gradebook summary from SQL fragments (``selectExpr``)."""
    return df.selectExpr(*SUMMARY_FRAGMENTS)


def summary_statement(spark: SparkSession, df: DataFrame, view: str = GRADEBOOK_VIEW) -> DataFrame:
    """The gradebook summary from a SQL statement over ``df`` registered as ``view``."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT {', '.join(SUMMARY_FRAGMENTS)} FROM {view}")


def marks_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: row count, distinct names (exact text), total marks, average grade."""
    return summary_columns(_marks(spark, data_dir))


MARKS_SUMMARY_SQL = """
SELECT count(*) AS row_cnt, count(DISTINCT name) AS unique_name,
       sum(marks)::BIGINT AS tot_marks, avg(grade)::DOUBLE AS avg_grade
FROM exam_marks
""".strip()


def most_common_sirname(df: DataFrame) -> str | None:
    """The sirname held by most rows (ties broken by the smaller text); one value reaches the Spark driver."""
    row = (
        df.where(F.col("sirname").isNotNull())
        .groupBy("sirname")
        .count()
        .orderBy(F.desc("count"), F.asc("sirname"))
        .first()
    )
    return row["sirname"] if row else None


def conditional_total(df: DataFrame, sirname: str | None) -> DataFrame:
    """Total marks where sirname equals the value exactly; NULL when nothing matches."""
    return df.select(sum_where(F.col("sirname") == F.lit(sirname), F.col("marks")).alias("new_col_1"))


def marks_conditional_total(spark: SparkSession, data_dir: str, sirname: str | None = None) -> DataFrame:
    """Total marks of one sirname (by default the most common one), without filtering rows."""
    df = _marks(spark, data_dir)
    return conditional_total(df, sirname if sirname is not None else most_common_sirname(df))


MARKS_CONDITIONAL_TOTAL_SQL = """
WITH top AS (SELECT sirname FROM exam_marks WHERE sirname IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, sirname LIMIT 1)
SELECT sum(CASE WHEN sirname = (SELECT sirname FROM top) THEN marks END)::BIGINT AS new_col_1
FROM exam_marks
""".strip()


def marks_sirname_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of marks and grades per sirname under caller-chosen names."""
    return group_measures(
        _marks(spark, data_dir),
        ["sirname"],
        {"tot_marks": F.sum("marks"), "tot_grade": F.sum("grade")},
    )


MARKS_SIRNAME_TOTALS_SQL = """
SELECT sirname, sum(marks)::BIGINT AS tot_marks, sum(grade)::BIGINT AS tot_grade FROM exam_marks GROUP BY 1
""".strip()

# Old-to-new names for the generated measure columns.
TOTALS_RENAMES = {"sum(marks)": "tot_marks", "sum(grade)": "tot_grade"}


def marks_sirname_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums per (sirname, name) pair, then the generated measure names renamed by a map."""
    sums = generated_sums(_marks(spark, data_dir), ["sirname", "name"], ["marks", "grade"])
    return rename_by_map(sums, TOTALS_RENAMES)


MARKS_SIRNAME_NAME_TOTALS_SQL = """
SELECT sirname, name, sum(marks)::BIGINT AS tot_marks, sum(grade)::BIGINT AS tot_grade
FROM exam_marks GROUP BY 1, 2
""".strip()

# Column-to-function spec of the grouped totals; the output follows this order.
TOTALS_SPEC = {"marks": "sum", "grade": "sum"}


def marks_spec_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped measures from a column-to-function map, emitted in the map's order."""
    return agg_by_spec(_marks(spark, data_dir), ["sirname"], TOTALS_SPEC)


MARKS_SPEC_TOTALS_SQL = """
SELECT sirname, sum(marks)::BIGINT AS sum_marks, sum(grade)::BIGINT AS sum_grade FROM exam_marks GROUP BY 1
""".strip()


def marks_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """marks + grade (from SQL text), marks + 2 and marks * 2; overflow is an error."""
    df = _marks(spark, data_dir)
    return df.select(
        "student_id",
        "marks",
        "grade",
        F.expr("marks + grade AS new_col"),
        checked_add("marks", 2).alias("new_col_2"),
        checked_multiply("marks", 2).alias("doubled"),
    )


MARKS_EXPRESSIONS_SQL = """
SELECT student_id, marks, grade, marks + grade AS new_col, marks + 2 AS new_col_2, marks * 2 AS doubled
FROM exam_marks
""".strip()


def marks_equality_flag(spark: SparkSession, data_dir: str, value: int = 20) -> DataFrame:
    """marks = value as a boolean beside grade, every row kept."""
    df = _marks(spark, data_dir)
    return df.select("student_id", equality_flag("marks", value, "is_match"), "grade")


MARKS_EQUALITY_FLAG_SQL = "SELECT student_id, marks = 20 AS is_match, grade FROM exam_marks"


def marks_lenient_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic on text operands; text that is not a number gives NULL, never an error."""
    df = _marks(spark, data_dir)
    return df.select(
        "student_id",
        lenient_add("name", 2).alias("name_plus"),
        lenient_multiply("name", 2).alias("name_times"),
        lenient_add("name", "sirname").alias("name_plus_sirname"),
        (df.marks.cast("double") + lenient_number("bonus_text")).alias("marks_plus_bonus"),
    )


# DuckDB's cast accepts the same decimal forms once '1d'-style suffixes and '_' are ruled out.
_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
MARKS_LENIENT_ARITHMETIC_SQL = f"""
SELECT student_id,
       CASE WHEN regexp_matches(trim(name, ' '), {_NUMBER}) THEN trim(name, ' ')::DOUBLE END + 2 AS name_plus,
       CASE WHEN regexp_matches(trim(name, ' '), {_NUMBER}) THEN trim(name, ' ')::DOUBLE END * 2 AS name_times,
       CASE WHEN regexp_matches(trim(name, ' '), {_NUMBER}) THEN trim(name, ' ')::DOUBLE END
     + CASE WHEN regexp_matches(trim(sirname, ' '), {_NUMBER}) THEN trim(sirname, ' ')::DOUBLE END AS name_plus_sirname,
       marks + CASE WHEN regexp_matches(trim(bonus_text, ' '), {_NUMBER}) THEN trim(bonus_text, ' ')::DOUBLE END
         AS marks_plus_bonus
FROM exam_marks
""".strip()


def marks_concat_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """name immediately followed by sirname; NULL if either is NULL."""
    return _marks(spark, data_dir).select("student_id", concat_strict("name", "sirname").alias("full_name"))


MARKS_CONCAT_NAMES_SQL = "SELECT student_id, name || sirname AS full_name FROM exam_marks"


def marks_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per grade; NULL grade is one group."""
    return group_count(_marks(spark, data_dir), "grade")


MARKS_GRADE_COUNTS_SQL = 'SELECT grade, count(*) AS "count" FROM exam_marks GROUP BY 1'


def marks_distinct_names_by_sirname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct names and rows per sirname."""
    return (
        _marks(spark, data_dir)
        .groupBy("sirname")
        .agg(F.count_distinct("name").alias("n_names"), F.count(F.lit(1)).alias("n_rows"))
    )


MARKS_DISTINCT_NAMES_BY_SIRNAME_SQL = """
SELECT sirname, count(DISTINCT name) AS n_names, count(*) AS n_rows FROM exam_marks GROUP BY 1
""".strip()


def marks_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, NULLs, and for free-text bonus_text the non-numeric values."""
    df = _marks(spark, data_dir)
    profile = table_profile(
        df,
        extra={
            "n_non_numeric": lambda c: F.count_if(is_non_numeric(c)) if c == "bonus_text" else None
        },
    )
    return profile.select("column_name", "n_rows", "n_nulls", "n_non_numeric")


MARKS_NULL_PROFILE_SQL = f"""
WITH t AS (
  SELECT count(*) AS n_rows,
         count(*) - count(student_id) AS n1, count(*) - count(name) AS n2,
         count(*) - count(sirname) AS n3, count(*) - count(marks) AS n4,
         count(*) - count(grade) AS n5, count(*) - count(bonus_text) AS n6,
         count(*) FILTER (WHERE bonus_text IS NOT NULL
                          AND NOT regexp_matches(trim(bonus_text, ' '), {_NUMBER})) AS bad
  FROM exam_marks)
SELECT c.column_name, t.n_rows, [t.n1, t.n2, t.n3, t.n4, t.n5, t.n6][c.pos] AS n_nulls,
       CASE WHEN c.column_name = 'bonus_text' THEN t.bad END AS n_non_numeric
FROM (VALUES (1, 'student_id'), (2, 'name'), (3, 'sirname'), (4, 'marks'), (5, 'grade'),
             (6, 'bonus_text')) AS c(pos, column_name), t
""".strip()


def student_name_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """name and sirname together in one two-element array cell."""
    return _marks(spark, data_dir).select("student_id", array_cell("name", "sirname").alias("names"))


def approx_name_counts_by_sirname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per sirname from a mergeable sketch per group."""
    return _marks(spark, data_dir).groupBy("sirname").agg(approx_distinct("name").alias("names_est"))


def approx_marks_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of marks per grade and overall, in one aggregation (a rollup)."""
    df = _marks(spark, data_dir).where(F.col("marks").isNotNull())
    q = approx_quantiles("marks", [0.25, 0.5, 0.75])
    return (
        df.rollup("grade")
        .agg(q.alias("q"), F.grouping("grade").alias("g"))
        .select(
            F.when(F.col("g") == 1, F.lit("all")).otherwise(F.lit("grade")).alias("scope"),
            "grade",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )


def marks_top_students(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best students of each sirname by marks (ties by student id), with their rank.

    Students without marks are left out; NULL sirname is a group of its own.  The top list is
    computed per map task before the shuffle, so the largest sirname costs ``k`` rows per task.
    """
    df = _marks(spark, data_dir).where(F.col("marks").isNotNull())
    top = top_per_group(df, ["sirname"], [F.desc("marks"), F.asc("student_id")], k)
    return top.select("sirname", F.col("rank").cast("int"), "student_id", "name", "marks")


MARKS_TOP_STUDENTS_SQL = """
SELECT sirname, rank::INTEGER AS rank, student_id, name, marks
FROM (SELECT *, row_number() OVER (PARTITION BY sirname ORDER BY marks DESC, student_id) AS rank
      FROM exam_marks WHERE marks IS NOT NULL)
WHERE rank <= 3
""".strip()


def marks_grade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose grade differs from the usual one for their marks, to find grading mistakes.

    The usual grade is the most frequent among students with the same marks, the smallest on a tie.
    Students without marks or grade are left out.  Grades are counted per marks first, so the
    gradebook meets a table with one row per value of marks.
    """
    graded = _marks(spark, data_dir).where("marks IS NOT NULL AND grade IS NOT NULL").select("student_id", "marks", "grade")
    usual = (
        graded.groupBy("marks", "grade")
        .agg(F.count("*").alias("n"))
        .groupBy("marks")
        .agg(F.min(F.struct(-F.col("n"), "grade"))["grade"].alias("usual_grade"), F.sum("n").alias("n_same_marks"))
    )
    return (
        graded.join(usual, "marks")
        .where("grade <> usual_grade")
        .select("student_id", "marks", "grade", "usual_grade", "n_same_marks")
    )


MARKS_GRADE_AUDIT_SQL = """
WITH g AS (SELECT * FROM exam_marks WHERE marks IS NOT NULL AND grade IS NOT NULL)
SELECT student_id, marks, grade,
       (SELECT u.grade FROM g u WHERE u.marks = g.marks GROUP BY u.grade ORDER BY count(*) DESC, u.grade LIMIT 1)
         AS usual_grade,
       (SELECT count(*) FROM g u WHERE u.marks = g.marks) AS n_same_marks
FROM g WHERE grade <> usual_grade
""".strip()
