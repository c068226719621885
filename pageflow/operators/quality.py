"""Data-quality checks: not-null tests, rejected rows and repeated report keys."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from pageflow.schemas import RAW_METRICS

NOT_NULL_COLUMNS = ["event_date", "page_path", *RAW_METRICS]

# Rules a cleaned row must pass to reach the model, in reporting order.
RULE_NAMES = ["event_date_not_null", "page_path_not_null",
              *[f"{m}_non_negative" for m in RAW_METRICS]]


def rules() -> list:
    """(name, condition) of each rule; a NULL condition counts as broken."""
    conds = [F.col("event_date").isNotNull(), F.col("page_path").isNotNull(),
             *[F.col(m) >= 0 for m in RAW_METRICS]]
    return list(zip(RULE_NAMES, conds))


def not_null_checks(df: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per tested column: how many rows are NULL there, and whether none are.

    All columns are counted in a single pass, then turned into rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], columns, "column_name", "failures")
            .select("column_name", F.col("failures").cast("bigint").alias("failures"),
                    (F.col("failures") == 0).alias("passed")))


def observe_nulls(df: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> tuple[DataFrame, Observation]:
    """``df``, and the NULLs of its columns, counted while some job writes or collects it."""
    seen = Observation()
    return df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), seen


def observed(seen: Observation) -> dict[str, int]:
    """What a finished job observed; empty where it found no rows on the way and left out the rest of its plan."""
    try:
        return seen.get
    except Py4JJavaError:  # raised for an observation without values
        return {}


def observed_checks(spark: SparkSession, seen: Observation, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """The rows of ``not_null_checks`` from counts that a finished job observed."""
    counts = observed(seen)
    return spark.createDataFrame([(c, counts.get(c, 0), not counts.get(c, 0)) for c in columns],
                                 "column_name string, failures long, passed boolean")


def failed_rules():
    """Array of the names of the rules a row breaks; a NULL breaks its rule."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules()]))


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that the load or model filters drop, with the rules each breaks."""
    return (typed.withColumn("failed_rules", failed_rules())
            .where(F.size("failed_rules") > 0))


def duplicate_keys(cleaned: DataFrame,
                   key: tuple[str, ...] = ("event_date", "page_path", "source", "medium")
                   ) -> DataFrame:
    """Report keys held by two or more rows, with row and load counts.

    Keys compare exactly; NULL equals NULL because grouping treats it so.
    """
    return (cleaned.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("processed_at").alias("loads"))
        .where(F.col("copies") >= 2))
