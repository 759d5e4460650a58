"""Data tests on the indicator table and the gate that stops later stages.

Each test returns its failing rows, so an empty result means it passes. The
gate computes the two live tests in a single aggregation over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


class QualityGateError(RuntimeError):
    """Raised when a live data test fails; later stages must not run."""


def _missing(df: DataFrame, column: str) -> Column:
    """Null test of a column; for floating columns NaN counts as null too."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def check_not_null(rows: DataFrame, column: str = "date") -> DataFrame:
    """Rows whose ``column`` is null (NaN counts as null for floating columns)."""
    return rows.where(_missing(rows, column))


def check_unique_key(rows: DataFrame, keys: tuple[str, ...] = ("coin_id", "date")) -> DataFrame:
    """Key values that occur more than once, with their count; null keys group like any value."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def check_unique_column(rows: DataFrame, column: str = "date") -> DataFrame:
    """Non-null values of one column that occur more than once."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def quality_report(rows: DataFrame, keys: tuple[str, ...] = ("coin_id", "date"), not_null: str = "date") -> DataFrame:
    """One row per live test: ``check``, ``failures``, ``should_warn``, ``should_error``.

    Both tests come out of one grouping by the key: the group count gives the
    repeated keys and a conditional count gives the null rows.
    """
    per_key = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(_missing(rows, not_null), F.lit(1))).alias("_nulls"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("not_null_date"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).cast("long").alias("unique_coinid_date"),
    )
    report = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("not_null_date").alias("check"), F.col("not_null_date").alias("failures")),
                F.struct(F.lit("unique_coinid_date").alias("check"), F.col("unique_coinid_date").alias("failures")),
            )
        ).alias("r")
    ).select("r.check", "r.failures")
    failing = F.col("failures") > 0
    return report.withColumns({"should_warn": failing, "should_error": failing})


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` when any test of a report should error."""
    failed = [r["check"] for r in report.where(F.col("should_error")).select("check").collect()]
    if failed:
        raise QualityGateError(f"data tests failed: {', '.join(sorted(failed))}")


def quality_report_sql(indicators_sql: str) -> str:
    return f"""
WITH t AS ({indicators_sql})
SELECT 'not_null_date' AS "check", count(*) AS failures, count(*) > 0 AS should_warn, count(*) > 0 AS should_error
FROM t WHERE date IS NULL
UNION ALL
SELECT 'unique_coinid_date', count(*), count(*) > 0, count(*) > 0
FROM (SELECT coin_id, date FROM t GROUP BY coin_id, date HAVING count(*) > 1)
"""
