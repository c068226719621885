"""The raw zone: flattened report rows as Parquet, one folder per date value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pageflow.schemas import RAW, RAW_COLUMNS


def write_raw(df: DataFrame, path: str, mode: str = "append",
              partition_by: tuple[str, ...] = ("date",)) -> None:
    """Writes raw rows partitioned by their date text (and any other given columns).

    ``append`` keeps every earlier file; ``overwrite`` replaces only the
    partitions present in ``df`` (dynamic partition overwrite). Rows are
    clustered by partition first (a rebalance, which adaptive execution
    splits where one property-day is far larger than the rest and merges
    where folders are tiny), so each task writes few folders and no task
    holds a hot day whole; inside a file rows are sorted by page so Parquet
    min/max statistics can skip row groups.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    cols = list(partition_by)
    (df.hint("rebalance", *cols).sortWithinPartitions(*cols, "page_path")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def read_raw(spark: SparkSession, path: str, extra: list | None = None, with_file: bool = False) -> DataFrame:
    """The raw zone read with the fixed raw schema, and on request the ``file`` of each row.

    Partition folders are parsed as text (``date=20240101`` stays the string
    ``20240101``) because the schema is given; a NULL date comes back NULL.
    """
    schema = T.StructType(RAW.fields + list(extra or []))
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*[f.name for f in schema.fields],
                     *([F.col("_metadata.file_path").alias("file")] if with_file else []))


def on_date(raw: DataFrame, day) -> DataFrame:
    """Every raw row of one report day, in either date form.

    The condition is on the partition column, so only that day's folders are
    listed and read.
    """
    forms = [day.strftime("%Y-%m-%d"), day.strftime("%Y%m%d")]
    return raw.where(F.col("date").isin(*forms))


def since(raw: DataFrame, day, columns: list[str] | None = None, date_col: str = "date") -> DataFrame:
    """Raw rows of valid report dates on or after ``day``, optionally projected."""
    from pageflow.functions.parsing import parse_date

    out = raw.where(parse_date(date_col) >= F.lit(day))
    return out.select(*(columns or RAW_COLUMNS))
