"""Jobs driven by the transactional reader's batches (``spout_batches``).

The stream here is the sequence of batch slices: each slice says which
offsets of one partition batch ``txid`` covers.  A replayed batch (attempt 2)
covers the same offsets as its first attempt.  Results are written keyed by
(txid, partition), so a replay or a restart after a failure rewrites the same
rows and never changes a total.  Messages are matched to slices with the
offset-block range join of :func:`plumage.operators.joins.assign_txids`, after
narrowing the message scan to the offset range of the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.operators.joins import assign_txids, first_attempt_slices
from plumage.operators.parse import MESSAGE_KEY, distinct_messages, flatten_tweets, hashtag_texts, parse_messages
from plumage.schema import BATCH_SCHEMA
from plumage.sources.tables import _as_glob, read_messages
from plumage.streaming.jobs import BatchHook, _run
from plumage.streaming.tables import COMPACT_AFTER, BatchTable, CountTable


def stream_slices(spark: SparkSession, batches_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(batches_path))


SLICE_KEY = ["txid", "kafka_partition"]


def messages_of(spark: SparkSession, messages_path: str, slices: DataFrame,
                project: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Messages covered by ``slices``, each with its ``txid``, once.

    ``project`` cuts the raw messages down to what is needed, before they are
    matched with slices and de-duplicated, so bodies are not shuffled.

    The offset bounds of the micro-batch per topic partition (one small row
    per partition) become literal filters, so the Parquet scan skips row
    groups outside the batch.
    """
    bounds = slices.groupBy("kafka_partition").agg(
        F.min("start_offset").alias("lo"), F.max("next_offset").alias("hi")).collect()
    msgs = read_messages(spark, messages_path)
    wanted = F.lit(False)  # a batch without slices reads nothing
    for b in bounds:
        wanted = wanted | ((F.col("kafka_partition") == b["kafka_partition"])
                           & (F.col("msg_offset") >= b["lo"]) & (F.col("msg_offset") < b["hi"]))
    return distinct_messages(assign_txids(project(msgs.where(wanted)), slices))


def run_transactional(
    spark: SparkSession,
    batches_path: str,
    state_dir: str,
    handle: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "transactional",
    state_partitions: int | None = None,
) -> None:
    """Feed each micro-batch of slices to ``handle(slices, batch_id)`` with a checkpoint."""
    _run(stream_slices(spark, batches_path, max_files_per_trigger), f"{state_dir}/checkpoint",
         handle, "append", trigger, name, state_partitions=state_partitions)


# Replay-safe per-batch totals ------------------------------------------------------


def batch_totals(
    spark: SparkSession,
    batches_path: str,
    messages_path: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
    state_partitions: int | None = None,
) -> BatchTable:
    """Per (txid, partition): distinct messages, valid tweets and hashtag rows.

    The rows of one slice are a pure function of its offsets, so writing them
    again for a replay or after a restart changes nothing.
    """
    table = BatchTable(spark, f"{state_dir}/slices",
                       "txid long, kafka_partition int, messages long, valid_tweets long, hashtag_rows long")

    def handle(slices: DataFrame, batch_id: int) -> None:
        s = first_attempt_slices(slices).persist()
        try:
            tags = hashtag_texts(F.col("tweet"))
            per_message = messages_of(spark, messages_path, s, lambda raw: parse_messages(raw).select(
                *MESSAGE_KEY,
                F.col("reason").isNull().alias("_valid"),
                F.when(F.col("reason").isNull(), F.size(tags)).otherwise(0).alias("_tags"),
            ))
            per_slice = per_message.groupBy("txid", "kafka_partition").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count(F.when(F.col("_valid"), 1)).alias("valid_tweets"),
                F.sum("_tags").cast("long").alias("hashtag_rows"),
            )
            rows = s.select("txid", "kafka_partition").join(per_slice, ["txid", "kafka_partition"], "left").select(
                "txid", "kafka_partition",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("messages", "valid_tweets", "hashtag_rows")],
            )
            table.write(rows, batch_id)
        finally:
            s.unpersist()
        table.commit(batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    run_transactional(spark, batches_path, state_dir, handle, trigger, max_files_per_trigger, "batch_totals", state_partitions=state_partitions)
    return table


def read_batch_totals(table: BatchTable) -> DataFrame:
    """One row per txid from the per-slice rows; replays of a slice count once."""
    per_slice = table.read().dropDuplicates(["txid", "kafka_partition"])
    return per_slice.groupBy("txid").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("messages", "valid_tweets", "hashtag_rows")]
    )


# Upserted absolute counts ------------------------------------------------------------


def _not_yet_applied(slices: DataFrame, applied: BatchTable, batch_id: int) -> DataFrame:
    """Slices that no earlier micro-batch applied (a replayed one is skipped).

    The partitions of one txid may land in different micro-batches.
    """
    done = applied.committed_batch()
    if done is None or batch_id == 0:
        return slices
    return slices.join(applied.read(before=batch_id).select(*SLICE_KEY).distinct(), SLICE_KEY, "left_anti")


def upsert_counts(
    spark: SparkSession,
    batches_path: str,
    messages_path: str,
    state_dir: str,
    rows_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    key_types: list[str],
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
    state_partitions: int | None = None,
    compact_after: int = COMPACT_AFTER,
) -> CountTable:
    """After each txid, write the absolute count of every key it touched.

    ``rows_of(tweets, "txid")`` turns the typed valid tweets into rows keyed
    by ``keys`` that carry the ``txid``.  Slices already applied are skipped, so a replayed batch
    rewrites nothing new; within a micro-batch, counts are cumulated in txid
    order on top of the committed counts of the touched keys.  Every
    ``compact_after`` micro-batches both tables are compacted, so that a batch reads one
    count per key and a few recent batches, however long the job has been running.
    """
    table = CountTable(spark, f"{state_dir}/table", keys, key_types, order="txid")
    applied = BatchTable(spark, f"{state_dir}/applied", "txid long, kafka_partition int")

    def handle(slices: DataFrame, batch_id: int) -> None:
        # A re-run of this micro-batch must see only earlier batches, never
        # what its own failed attempt may already have committed.
        s = _not_yet_applied(first_attempt_slices(slices), applied, batch_id).persist()
        try:
            typed = messages_of(spark, messages_path, s, lambda raw: flatten_tweets(parse_messages(raw)))
            deltas = rows_of(typed, "txid").groupBy(*keys, "txid").agg(F.count(F.lit(1)).alias("_delta"))
            prior = table.snapshot_before(batch_id).join(deltas.select(*keys).distinct(), keys, "left_semi")
            w = Window.partitionBy(*keys).orderBy("txid").rowsBetween(Window.unboundedPreceding, 0)
            absolute = deltas.join(prior.withColumnRenamed("count", "_prior"), keys, "left").select(
                *keys, "txid",
                (F.coalesce(F.col("_prior"), F.lit(0)) + F.sum("_delta").over(w)).alias("count"),
            )
            table.write(absolute.select(*keys, "count", "txid"), batch_id)
            applied.write(s.select(*SLICE_KEY).distinct(), batch_id)
        finally:
            s.unpersist()
        table.commit(batch_id)
        applied.commit(batch_id)
        for written in (table, applied):
            written.compact_if_due(batch_id, compact_after)
        if after_batch is not None:
            after_batch(batch_id)

    run_transactional(spark, batches_path, state_dir, handle, trigger, max_files_per_trigger, "upsert_counts", state_partitions=state_partitions)
    return table


# User state updaters ---------------------------------------------------------------


def apply_updater(
    spark: SparkSession,
    batches_path: str,
    messages_path: str,
    state_dir: str,
    prepare: Callable[[DataFrame], DataFrame],
    updater,
    schema: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> BatchTable:
    """Hand each micro-batch's rows, partition by partition, to a user bulk writer.

    ``prepare`` turns the typed valid tweets (with ``txid``) into the rows the
    writer wants; ``updater`` is called once per partition with an iterator of
    pandas DataFrames and yields the state updates it makes (``schema``).
    Slices already applied are skipped, so a replay changes nothing.
    """
    table = BatchTable(spark, f"{state_dir}/state", schema)
    applied = BatchTable(spark, f"{state_dir}/applied", "txid long, kafka_partition int")

    def handle(slices: DataFrame, batch_id: int) -> None:
        s = _not_yet_applied(first_attempt_slices(slices), applied, batch_id).persist()
        try:
            rows = prepare(messages_of(spark, messages_path, s, lambda raw: flatten_tweets(parse_messages(raw))))
            table.write(rows.mapInPandas(updater, schema), batch_id)
            applied.write(s.select(*SLICE_KEY).distinct(), batch_id)
        finally:
            s.unpersist()
        table.commit(batch_id)
        applied.commit(batch_id)

    run_transactional(spark, batches_path, state_dir, handle, trigger, max_files_per_trigger, "state_updater", state_partitions=state_partitions)
    return table
