"""Hashtag counts per day of writing, published once the day is over and corrected afterwards.

The stream's own broker times are the clock, so a replay publishes the same days.  When a
micro-batch brings the first message of a later day, everything counted for the days
before it is published.  Later tweets of a published day publish their hashtag again, with
the new counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.scalar import utc_day
from plumage.sources.tables import message_source
from plumage.streaming.jobs import BatchHook, _run, unique_messages
from plumage.streaming.tables import BatchTable

KEYS = ["day", "content_name"]
COUNTS_DDL = "day date, content_name string, on_time bigint, late bigint"


def tables(spark: SparkSession, state_dir: str) -> tuple[BatchTable, BatchTable, BatchTable]:
    """Counts of all days, published counts, and the day that the stream had reached after each micro-batch."""
    return (BatchTable(spark, f"{state_dir}/counts", COUNTS_DDL), BatchTable(spark, f"{state_dir}/published", COUNTS_DDL),
            BatchTable(spark, f"{state_dir}/clock", "today date"))


def latest(rows: DataFrame) -> DataFrame:
    """The newest counts of each day and hashtag, from rows with their ``batch_id``."""
    newest = F.max_by(F.struct("on_time", "late"), "batch_id").alias("newest")
    return rows.groupBy(*KEYS).agg(newest).select(*KEYS, "newest.*")


def day_reached(clock: BatchTable, before: int | None = None):
    return clock.read(before=before).agg(F.max("today")).first()[0]


def publish_days(
    spark: SparkSession,
    messages: str | DataFrame,
    state_dir: str,
    definition,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
    state_partitions: int | None = None,
) -> None:
    """Keep the daily counts of the message stream and publish those of finished days.

    ``definition`` turns tweets into rows (day, content_name, late).  Read the
    results with :func:`published_days` and :func:`open_days`.
    """
    counts, published, clock = tables(spark, state_dir)
    tweets = unique_messages(message_source(spark, messages, max_files_per_trigger), definition.columns, definition.extra)
    rows = definition.rows(tweets.withColumn("today", utc_day("broker_ts")), "today")
    daily = rows.groupBy(*KEYS).agg(F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late"),
                                    F.max("today").alias("today"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            counts.write(changed.drop("today"), batch_id)
            before = day_reached(clock, batch_id)
            today = max(filter(None, (before, changed.agg(F.max("today")).first()[0])), default=None)
            clock.write(spark.createDataFrame([(today,)], "today date"), batch_id)
            finished = changed.where(F.col("day") < F.lit(today)).drop("today")
            if before is not None and before < today:
                waiting = counts.batches(upto=batch_id - 1).where((F.col("day") >= F.lit(before)) & (F.col("day") < F.lit(today)))
                finished = finished.unionByName(latest(waiting).join(changed.select(*KEYS), KEYS, "left_anti"))
            published.write(finished, batch_id)
        finally:
            changed.unpersist()
        for table in (counts, clock, published):
            table.commit(batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    _run(daily, f"{state_dir}/checkpoint", sink, "update", trigger, "daily", state_partitions)


def published_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current counts of all finished days: (day, content_name, on_time, late)."""
    published = tables(spark, state_dir)[1]
    rows = published.batches()
    return published.read() if rows is None else latest(rows)


def open_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts so far of the days that are not over."""
    counts, _, clock = tables(spark, state_dir)
    rows, today = counts.batches(), day_reached(clock)
    return counts.read() if rows is None else latest(rows.where(F.col("day") >= F.lit(today)))
