"""Streaming jobs over collected hits, arriving in ``received_at`` order.

Every job first keeps the earliest arrival of each ``hit_id``: a batch's
copies collapse to their first arrival, and ids seen in earlier batches
are dropped, so a copy that comes hours later is suppressed. The ids seen are
keyed state of the stream: a batch looks up only its own ids, and the
state's changes are saved with the stream's checkpoint.

Built-in watermarks follow the largest event time seen, and a client clock
months ahead would push them past every window still open. Here windows are
closed by arrival time instead: each job states a deadline by which a hit
must have arrived, and once the stream's arrivals pass a deadline the
window is final and emitted once. At the end of a run, windows still open
are reported separately as provisional.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from pageflow.functions.parsing import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros, floor_micros, hour_start, utc_date,
)
from pageflow.operators import hits as H, report as R, sessions as S
from pageflow.plans.zones import Zones
from pageflow.schemas import HITS, HIT_COLUMNS
from pageflow.streaming.runner import (
    keyed_state, read_batch, read_output, read_store, run_available, write_batch,
)

FIRSTS = T.StructType(HITS.fields + [T.StructField("batch_id", T.LongType())])
PROGRESS = T.StructType([T.StructField("arrived_until", T.TimestampType()),
                         T.StructField("batch_id", T.LongType())])


def hit_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Hits read as a stream from a folder of Parquet files, oldest file first."""
    return (spark.readStream.schema(HITS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _as_utc(value: datetime | None) -> datetime | None:
    """A timestamp read back from Spark (naive, in local time) as an aware UTC value."""
    if value is None:
        return None
    return value.astimezone(timezone.utc)


def with_new_ids(stream: DataFrame, columns: list[str] = HIT_COLUMNS) -> DataFrame:
    """Each batch's hits and, as further rows with ``is_new``, those of its ids that came in no earlier batch.

    So state holds bare ids, not hits, and all copies in a batch stay until its earliest is chosen.
    """
    new = stream.select("hit_id").dropDuplicates(["hit_id"]).withColumn("is_new", F.lit(True))
    return stream.select(*columns).withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_arrivals(batch: DataFrame, columns: list[str] = HIT_COLUMNS) -> DataFrame:
    """The first arrival of each new id in a batch from ``with_new_ids``.

    Few hits are re-sent, so they are dealt out by id before they are sorted, not in the few tasks that read a file.
    """
    others = [c for c in columns if c not in ("hit_id", "received_at")]
    hit = F.when(~F.col("is_new"), F.struct("received_at", *others))
    firsts = batch.repartition("hit_id").groupBy("hit_id").agg(F.max("is_new").alias("is_new"), F.min(hit).alias("first"))
    return firsts.where("is_new").select("hit_id", "first.*").select(*columns)


class ArrivalJob:
    """Shared state of one streaming job: first arrivals and arrival progress.

    First arrivals keep the hits' columns up to ``until``. As a leading part of all columns, they are the same
    whichever of them are compared to choose between copies that arrived together.
    """

    def __init__(self, spark: SparkSession, zones: Zones, until: str = HIT_COLUMNS[-1]):
        self.spark = spark
        self.zones = zones
        self.schema = T.StructType(HITS.fields[:HIT_COLUMNS.index(until) + 1])
        self.firsts = zones.path("state", "first_arrivals")
        self.progress = zones.path("state", "progress")

    def run(self, stream: DataFrame, handler: Callable[[DataFrame, int], None]) -> None:
        """Hands the new hits of each batch, stored and read back, to ``handler``."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            write_batch(first_arrivals(batch, self.schema.names), self.firsts, batch_id)
            handler(read_batch(self.spark, self.firsts, self.schema, batch_id), batch_id)

        with keyed_state(self.spark):
            run_available(with_new_ids(stream, self.schema.names), self.zones.checkpoints, handle)

    def advance(self, fresh: DataFrame, batch_id: int):
        """Records how far arrivals have come; returns (before, after) this batch."""
        before = _as_utc(read_store(self.spark, self.progress, PROGRESS)
                         .where(F.col("batch_id") < batch_id)
                         .agg(F.max("arrived_until")).first()[0])
        latest = _as_utc(fresh.agg(F.max("received_at")).first()[0])
        after = max([t for t in (before, latest) if t is not None], default=None)
        write_batch(self.spark.range(1).select(F.lit(after).cast("timestamp").alias("arrived_until")),
                    self.progress, batch_id)
        return before, after

    def all_firsts(self) -> DataFrame:
        return read_store(self.spark, self.firsts, FIRSTS).drop("batch_id")


def dedupe_hits(spark: SparkSession, stream: DataFrame, zones: Zones) -> DataFrame:
    """Passes each hit once, as its first arrival; returns everything passed so far."""
    job = ArrivalJob(spark, zones)
    job.run(stream, lambda fresh, batch_id: None)
    return job.all_firsts().select(*HIT_COLUMNS)


def _closing_job(spark, stream, zones, until, accept, deadline, finish):
    """Runs a job whose groups close at a per-hit arrival ``deadline``.

    Each batch emits, with ``finish``, the groups whose deadline its arrivals
    passed, and hands the accepted hits of the others on to the next batch.
    So a batch costs work in proportion to its hits and the open groups, not
    to the history. Returns the emitted groups and, separately, the groups
    still open at the end.
    """
    job = ArrivalJob(spark, zones, until)
    pending = zones.path("state", "open")
    closed = zones.path("output", "closed")
    schema = T.StructType(job.schema.fields + [T.StructField("deadline", T.TimestampType())])

    def handle(fresh: DataFrame, batch_id: int) -> None:
        before, after = job.advance(fresh, batch_id)
        if after is None:
            return
        rows = fresh.where(accept).withColumn("deadline", deadline)
        if before is not None:
            rows = rows.where(F.col("deadline") > F.lit(before))
        rows = rows.unionByName(read_batch(spark, pending, schema, batch_id - 1))
        write_batch(rows.where(F.col("deadline") > F.lit(after)), pending, batch_id)
        write_batch(finish(rows.where(F.col("deadline") <= F.lit(after))), closed, batch_id)

    job.run(stream, handle)
    last = read_store(spark, job.progress, PROGRESS).agg(F.max("batch_id")).first()[0]
    still_open = read_batch(spark, pending, schema, -1 if last is None else last)
    return read_output(spark, closed), finish(still_open)


def hourly_traffic(spark: SparkSession, stream: DataFrame, zones: Zones,
                   lateness: timedelta = timedelta(hours=2)) -> DataFrame:
    """Hits, page views and users per property and UTC hour of event time.

    A hit counts when it arrived before its hour's end plus ``lateness``.
    """
    close_us = MICROS_PER_HOUR + int(lateness.total_seconds()) * MICROS_PER_SECOND
    deadline = F.timestamp_micros(floor_micros("ts", MICROS_PER_HOUR) + F.lit(close_us))
    accept = F.col("received_at") < deadline

    def finish(rows: DataFrame) -> DataFrame:
        # Each hit is there once, so that only users are counted as distinct.
        return rows.groupBy("property_id", hour_start("ts").alias("window_start")).agg(
            F.count(F.lit(1)).alias("hits"), F.count_if(F.col("event_name") == H.PAGE_VIEW).alias("page_views"),
            F.count_distinct("user_id").alias("users"))

    done, still_open = _closing_job(spark, stream, zones, "event_name", accept, deadline, finish)
    return still_open if done is None else done.unionByName(still_open)


def daily_report(spark: SparkSession, stream: DataFrame, zones: Zones,
                 lateness: timedelta = timedelta(hours=48)) -> DataFrame:
    """The per-property daily traffic report, each day closed ``lateness`` after it ends.

    Sessions of a day depend only on that day's accepted hits, so a closing
    day is sessionized and reported on its own.
    """
    close_us = MICROS_PER_DAY + int(lateness.total_seconds()) * MICROS_PER_SECOND
    deadline = F.timestamp_micros(floor_micros("ts", MICROS_PER_DAY) + F.lit(close_us))
    accept = F.col("received_at") < deadline
    keys = ["property_id", "date", *R.REPORT_DIMENSIONS]

    def finish(rows: DataFrame) -> DataFrame:
        s = S.sessionize(rows.drop("deadline")).withColumn("date", utc_date("ts"))
        return R.run_report(s, keys).select(*keys, *R.REPORT_METRICS)

    done, still_open = _closing_job(spark, stream, zones, "medium", accept, deadline, finish)
    return still_open if done is None else done.unionByName(still_open)


VISITS = T.StructType([T.StructField("property_id", T.LongType()),
                       T.StructField("user_id", T.LongType()),
                       T.StructField("started_at", T.TimestampType()),
                       T.StructField("ended_at", T.TimestampType()),
                       T.StructField("hits", T.LongType()),
                       T.StructField("page_views", T.LongType()),
                       T.StructField("closed", T.BooleanType()),
                       T.StructField("batch_id", T.LongType())])
VISIT_COLUMNS = ["property_id", "user_id", "started_at", "ended_at", "hits", "page_views"]


def merge_visits(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Joins visits of a user whose time spans lie at most ``gap_seconds`` apart.

    Each input row is a visit summary (first and last ``ts``, hits, page
    views). Sorted by start, a visit continues the one before it when it
    starts no more than the gap after the latest end so far; the union of
    two hit sets forms exactly these merged visits, so summaries stand in
    for their hits. A user has few open visits and few new ones per batch,
    so the window over them stays small even for the busiest client.
    """
    w = Window.partitionBy("property_id", "user_id").orderBy("started_at", "ended_at")
    reach = F.max(epoch_micros("ended_at")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reach.isNull() | (epoch_micros("started_at") - reach > gap_seconds * MICROS_PER_SECOND))
    numbered = (visits.withColumn("_opens", opens.cast("int"))
                .withColumn("_visit", F.sum("_opens").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return numbered.groupBy("property_id", "user_id", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("page_views").cast("bigint").alias("page_views")).select(*VISIT_COLUMNS)


def sessionize(spark: SparkSession, stream: DataFrame, zones: Zones,
               max_skew: timedelta = timedelta(hours=24),
               gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Visits built from hits whose arrival and event time differ by at most ``max_skew``.

    Every later hit has ``ts`` no earlier than the arrivals so far minus
    ``max_skew``, so a visit that ended ``gap`` before that point can no longer
    grow: it is emitted (stored as closed) in the batch that closes it. Visits
    still open are carried to the next batch as summaries, and each batch
    merges its own hits' visits into them, so a batch costs work in
    proportion to its hits and the open visits, not to the history. A late
    hit that closes a gap merges two open visits before either is emitted.
    """
    job = ArrivalJob(spark, zones)
    store = zones.path("state", "visits")
    skew_us = int(max_skew.total_seconds()) * MICROS_PER_SECOND
    gap_s = int(gap.total_seconds())
    accept = F.abs(epoch_micros("received_at") - epoch_micros("ts")) <= F.lit(skew_us)

    def new_visits(rows: DataFrame) -> DataFrame:
        s = S.session_table(S.sessionize(rows.select(*HIT_COLUMNS), gap_seconds=gap_s))
        return s.select("property_id", "user_id", "started_at", "ended_at",
                        F.col("hits").cast("bigint").alias("hits"),
                        F.col("page_views").cast("bigint").alias("page_views"))

    def open_before(batch_id: int) -> DataFrame:
        """The visits left open by the latest earlier batch."""
        stored = read_store(spark, store, VISITS).where(F.col("batch_id") < batch_id)
        last = stored.agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], VISITS).select(*VISIT_COLUMNS)
        return (stored.where((F.col("batch_id") == last) & ~F.col("closed"))
                .select(*VISIT_COLUMNS))

    def handle(fresh: DataFrame, batch_id: int) -> None:
        _, after = job.advance(fresh, batch_id)
        if after is None:
            return
        hi = after - max_skew - gap
        merged = merge_visits(new_visits(fresh.where(accept)).unionByName(open_before(batch_id)),
                              gap_s)
        write_batch(merged.withColumn("closed", F.col("ended_at") < F.lit(hi)), store, batch_id)

    job.run(stream, handle)
    stored = read_store(spark, store, VISITS)
    last = stored.agg(F.max("batch_id")).first()[0]
    if last is None:
        return stored.select(*VISIT_COLUMNS)
    return stored.where(F.col("closed") | (F.col("batch_id") == last)).select(*VISIT_COLUMNS)
