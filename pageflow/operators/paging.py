"""Reports that take several requests: which rows the answers cover, and which answer counts for each row.

A run is one fetch of a report, the answers that share property, report date and start. Answers may
overlap, fail or be missing. Coverage follows from where each answer starts and how many rows it
holds, so the rows themselves are read only for the runs that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pageflow.operators.landing import parse_body

DAY = ["property_id", "report_date"]
RUN = [*DAY, "run_at"]


def read_responses(responses: DataFrame) -> DataFrame:
    """Answers with ``usable`` (status 200 and one JSON object), the first and next row number, rows and row count."""
    parsed = responses.withColumn("_doc", F.when(F.col("status") == 200, parse_body("body")))
    return parsed.select(
        "response_id", *RUN, "received_at", "status", F.col("_doc").isNotNull().alias("usable"),
        F.col("row_offset").alias("first_row"),
        (F.col("row_offset") + F.coalesce(F.size("_doc.rows"), F.lit(0))).alias("next_row"),
        F.col("_doc.rows").alias("rows"),
        F.when(F.col("_doc").isNotNull(), F.coalesce("_doc.rowCount", F.lit(0))).alias("row_count"))


def _stretches(read: DataFrame) -> DataFrame:
    """Answers that hold rows, with ``reached``: the next row after all that start before them."""
    before = Window.partitionBy(*RUN).orderBy("first_row", "next_row", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    return (read.where(F.col("usable") & (F.col("next_row") > F.col("first_row")))
            .select(*RUN, "first_row", "next_row", F.coalesce(F.max("next_row").over(before), F.lit(0)).alias("reached")))


def run_coverage(read: DataFrame) -> DataFrame:
    """Per run: ``row_count`` (the largest stated; NULL without a usable answer), ``held``, and whether it is ``complete``."""
    new = F.greatest(F.lit(0), F.col("next_row") - F.greatest("first_row", "reached"))
    held = _stretches(read).groupBy(*RUN).agg(F.sum(new).alias("held"), F.max("next_row").alias("end"))
    return (read.groupBy(*RUN).agg(F.max("row_count").alias("row_count")).join(held, RUN, "left")
            .select(*RUN, "row_count", F.coalesce("held", F.lit(0)).alias("held"), F.coalesce("end", F.lit(0)).alias("end"))
            .withColumn("complete", F.coalesce(F.col("held") == F.col("row_count"), F.lit(False))))


def missing_rows(read: DataFrame, coverage: DataFrame) -> DataFrame:
    """The stretches of rows that incomplete runs lack, to be asked for again.

    ``last_missing`` is NULL where no usable answer says how long the report is.
    """
    open_runs = coverage.where(~F.col("complete"))
    between = (_stretches(read).where(F.col("first_row") > F.col("reached")).join(open_runs.select(*RUN), RUN, "left_semi")
               .select(*RUN, F.col("reached").alias("first_missing"), (F.col("first_row") - 1).alias("last_missing")))
    after = open_runs.where(F.col("row_count").isNull() | (F.col("row_count") > F.col("end"))).select(
        *RUN, F.col("end").alias("first_missing"), (F.col("row_count") - 1).alias("last_missing"))
    return between.unionByName(after)


def newest_complete(coverage: DataFrame) -> DataFrame:
    """Per property and report date, the latest complete run."""
    return (coverage.where("complete").groupBy(*DAY)
            .agg(F.max(F.struct("run_at", "row_count")).alias("run")).select(*DAY, "run.*"))


def report_rows(read: DataFrame, runs: DataFrame) -> DataFrame:
    """``row_number`` (from 0) and ``row`` of the given runs; of repeated rows, the one received last."""
    held = (read.where("usable").join(runs.select(*RUN), RUN, "left_semi")
            .select(*RUN, "first_row", "received_at", "response_id", F.posexplode("rows").alias("at", "row")))
    return (held.groupBy(*RUN, (F.col("first_row") + F.col("at")).alias("row_number"))
            .agg(F.max_by("row", F.struct("received_at", "response_id")).alias("row")))
