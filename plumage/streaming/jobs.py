"""Streaming jobs over the landed broker messages.

Every job reads ``tweet_messages`` as a file stream with a declared schema
and a checkpoint, so a stop and restart resumes exactly after the last
committed micro-batch.  Copies of a message (same partition and offset) are
removed with exact, stateful de-duplication; its state lives in RocksDB on
the executors' disks, not on the heap.  Sinks are the restart-safe tables of
:mod:`plumage.streaming.tables`.

``messages_path`` is a folder (or file) of landed messages, or any streaming
DataFrame with the same columns, such as
:func:`plumage.sources.tables.kafka_messages`.

``trigger`` defaults to ``availableNow``: process everything that has landed,
in as many micro-batches as the source limits allow, then stop.  Pass
``{"processingTime": "1 minute"}`` for a job that keeps running.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumage.operators.parse import (
    MESSAGE_KEY,
    TWEET_COLUMNS,
    content_rows,
    flatten_tweets,
    hashtag_url_rows,
    parse_messages,
    recovered_tweets,
)
from plumage.operators.search import TERM_BUCKETS, merged_blocks, postings, ranked_blocks, term_bucket
from plumage.sources.tables import message_source
from plumage.streaming.ranges import new_messages
from plumage.streaming.tables import BatchTable, CountTable

log = logging.getLogger(__name__)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchHook = Callable[[int], None]

DOCUMENTS_PER_FILE = 1_000_000  # documents whose postings of a term bucket one task writes
COMPACT_AFTER = 32              # micro-batches of the search index, or a quarter of all if that is more

# Schemas of the tables the jobs write, so that a table with no committed
# batch yet reads as empty.
TWEETS_DDL = (
    "kafka_partition int, msg_offset long, tweet_id long, created_at string, text string, user_id long, "
    "screen_name string, user_lang string, followers_count int, country_code string, has_place boolean, "
    "hashtags array<string>, urls array<string>"
)
QUARANTINE_DDL = "kafka_partition int, msg_offset long, value string, reason string"
RAW_DDL = "kafka_partition int, msg_offset long, broker_ts timestamp, value string"
TRACE_DDL = "kafka_partition int, msg_offset long, value string"
LABELLED_TRACE_DDL = TRACE_DDL + ", label string, partition_id int, partition_count int"
CONTENT_DDL = "tweet_id long, content_name string"
PAIRS_DDL = "tweet_id long, hashtag string, url string"
DOCUMENTS_DDL = "tweet_id long, text string"
POSTINGS_DDL = "term string, tweet_id long, tf long, doc_len long, bucket int, block int"
POSTINGS_LAYOUT = ["bucket", "block"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk, off-heap) for new queries.

    All-time counts and the de-duplication state grow with the number of
    distinct keys, which must not be bounded by executor heap.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a job started on a fresh checkpoint: one per core of
    the cluster, capped by the session's shuffle partitions."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(shuffle, spark.sparkContext.defaultParallelism))


def _run(
    df: DataFrame,
    checkpoint: str,
    sink,
    output_mode: str,
    trigger: dict | None,
    name: str,
    state_partitions: int | None = None,
):
    """Start the query, wait for it, and return it.

    ``state_partitions`` sets the shuffle (and state) partitions of a query
    starting on a new checkpoint; a restarted query keeps the number stored
    in its checkpoint.  The session setting is changed only while the query
    starts, because the query keeps its own copy of the session from then on.
    """
    spark = df.sparkSession
    use_rocksdb_state(spark)
    writer = (
        df.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return query


def unique_messages(stream: DataFrame, columns, extra=(), by_ranges: bool = False) -> DataFrame:
    """Valid tweets of a message stream with ``columns``, one row per message.

    ``by_ranges``: remember ranges of offsets (see :mod:`plumage.streaming.ranges`)
    instead of every message, for streams that run for long.
    """
    parsed = parse_messages(stream)
    keep = list(MESSAGE_KEY) + [c for c in columns if c not in MESSAGE_KEY]
    if not by_ranges:
        return flatten_tweets(parsed, *extra).select(*keep).dropDuplicates(MESSAGE_KEY)
    # Rejected messages go along, as their offsets would otherwise be gaps between ranges.
    all_messages = parsed.withColumns({"valid": F.col("reason").isNull(), "reason": F.lit(None).cast("string")})
    return new_messages(flatten_tweets(all_messages, *extra, "valid").select(*keep, "valid")).where("valid").drop("valid")


# Count tables ------------------------------------------------------------------------


def maintain_counts(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    definition,
    key_types,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
    state_partitions: int | None = None,
    by_ranges: bool = False,
) -> CountTable:
    """Keep the all-time count table of a count definition up to date.

    The stream is parsed, de-duplicated per message, turned into rows by the
    definition and counted with a streaming aggregation in update mode.  Each
    micro-batch hands the absolute counts of the keys it touched to the count
    table, which writes them idempotently and then commits the batch.  State
    has no expiry and nothing is dropped for being late.  ``by_ranges`` must stay
    the same for a ``state_dir``.
    """
    table = CountTable(spark, f"{state_dir}/table", definition.keys, key_types)
    stream = message_source(spark, messages_path, max_files_per_trigger)
    rows = definition.rows(unique_messages(stream, definition.columns, definition.extra, by_ranges))
    counts = rows.groupBy(*definition.keys).agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_counts(batch, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    _run(counts, f"{state_dir}/checkpoint", sink, "update", trigger, definition.name, state_partitions=state_partitions)
    return table


# Typed tweets and quarantine -----------------------------------------------------


def ingest(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
    state_partitions: int | None = None,
) -> tuple[BatchTable, BatchTable]:
    """Parse the message stream into a typed tweets table and a quarantine table.

    Each message is parsed once.  Copies are removed after that, so that only the
    bodies of rejected messages are shuffled.  Every message reaches exactly one
    of the two tables, once, also across restarts.
    """
    tweets_table = BatchTable(spark, f"{state_dir}/tweets", TWEETS_DDL)
    quarantine = BatchTable(spark, f"{state_dir}/quarantine", QUARANTINE_DDL)
    rejected = F.col("reason").isNotNull()
    stream = parse_messages(message_source(spark, messages_path, max_files_per_trigger)).select(
        *MESSAGE_KEY, F.when(~rejected, F.col("tweet")).alias("tweet"), F.when(rejected, F.col("value")).alias("value"),
        "reason").dropDuplicates(MESSAGE_KEY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            tweets_table.write(flatten_tweets(parsed).select(*TWEET_COLUMNS), batch_id)
            quarantine.write(
                parsed.where(F.col("reason").isNotNull()).select("kafka_partition", "msg_offset", "value", "reason"),
                batch_id,
            )
            tweets_table.commit(batch_id)
            quarantine.commit(batch_id)
        finally:
            parsed.unpersist()
        if after_batch is not None:
            after_batch(batch_id)

    _run(stream, f"{state_dir}/checkpoint", sink, "append", trigger, "ingest", state_partitions=state_partitions)
    return tweets_table, quarantine


def recover(spark: SparkSession, state_dir: str) -> BatchTable:
    """Move quarantined messages whose only fault is a follower count sent as text to the typed tweets.

    ``state_dir`` is that of :func:`ingest`.  The repaired tweets are listed in a
    table of their own, which is returned, then added to the tweets table and
    taken out of the quarantine.  A run that failed is completed by the next one;
    messages are added once, however often this runs.
    """
    tweets = BatchTable(spark, f"{state_dir}/tweets", TWEETS_DDL)
    quarantine = BatchTable(spark, f"{state_dir}/quarantine", QUARANTINE_DDL)
    repaired = BatchTable(spark, f"{state_dir}/recovered", TWEETS_DDL)
    newest, settled = quarantine.committed_batch(), quarantine.compacted_version()
    if newest is None or newest == settled:
        return repaired
    done = repaired.committed_batch()
    if newest != done:
        found = recovered_tweets(quarantine.batches(after=done, upto=newest))
        repaired.write(found.select(*TWEET_COLUMNS), newest)
        repaired.commit(newest)
    moved = repaired.batches(after=settled, upto=newest).drop("batch_id")
    tweets.add(moved.join(tweets.read().select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").select(*TWEET_COLUMNS))
    quarantine.compact(without=moved.select(*MESSAGE_KEY))
    return repaired


# Raw taps --------------------------------------------------------------------------


def tap(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    label: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    console_rows: int = 0,
    state_partitions: int | None = None,
) -> BatchTable:
    """Log every raw message as it arrives, unparsed and not de-duplicated.

    With ``label``, each row is also tagged with the label, the index of the
    partition that processed it and the number of partitions of that step,
    and the row total of each micro-batch is logged.  Rows go to a trace
    table; the first ``console_rows`` of each micro-batch are also printed in full.
    """
    trace = BatchTable(spark, f"{state_dir}/trace", TRACE_DDL if label is None else LABELLED_TRACE_DDL)
    stream = message_source(spark, messages_path, max_files_per_trigger)
    cols = ["kafka_partition", "msg_offset", "value"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols)
        if label is not None:
            n_parts = rows.rdd.getNumPartitions()
            rows = rows.select(
                *cols,
                F.lit(label).alias("label"),
                F.spark_partition_id().alias("partition_id"),
                F.lit(n_parts).alias("partition_count"),
            )
        metrics = Observation()
        trace.write(rows.observe(metrics, F.count(F.lit(1)).alias("rows")), batch_id)
        total = metrics.get["rows"]
        if console_rows:
            rows.write.format("console").mode("append").option("numRows", console_rows).option("truncate", False).save()
        trace.commit(batch_id, total)
        log.info("batch %s of %s: %s rows", batch_id, label or "tap", total)

    _run(stream, f"{state_dir}/checkpoint", sink, "append", trigger, "tap", state_partitions=state_partitions)
    return trace


def raw_stream(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> BatchTable:
    """Land the raw message stream (partition, offset, broker time, value) as read."""
    out = BatchTable(spark, f"{state_dir}/raw", RAW_DDL)
    stream = message_source(spark, messages_path, max_files_per_trigger).select(
        "kafka_partition", "msg_offset", "broker_ts", "value"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        out.write(batch, batch_id)
        out.commit(batch_id)

    _run(stream, f"{state_dir}/checkpoint", sink, "append", trigger, "ingest_raw", state_partitions=state_partitions)
    return out


# Fan-out -------------------------------------------------------------------------------


def fanout(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> tuple[BatchTable, BatchTable]:
    """Parse each micro-batch once and write a hashtag branch and a URL branch
    to separate sinks."""
    hashtags = BatchTable(spark, f"{state_dir}/hashtags", CONTENT_DDL)
    urls = BatchTable(spark, f"{state_dir}/urls", CONTENT_DDL)
    stream = unique_messages(message_source(spark, messages_path, max_files_per_trigger), ["tweet_id", "hashtags", "urls"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        contents = content_rows(batch).persist()
        try:
            hashtags.write(contents.where(F.col("content_type") == "hashtag").select("tweet_id", "content_name"), batch_id)
            urls.write(contents.where(F.col("content_type") == "url").select("tweet_id", "content_name"), batch_id)
        finally:
            contents.unpersist()
        hashtags.commit(batch_id)
        urls.commit(batch_id)

    _run(stream, f"{state_dir}/checkpoint", sink, "append", trigger, "fanout", state_partitions=state_partitions)
    return hashtags, urls


def pair_contents(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> BatchTable:
    """Append every (hashtag, URL) pair of each new tweet message to a table."""
    pairs = BatchTable(spark, f"{state_dir}/pairs", PAIRS_DDL)
    stream = unique_messages(message_source(spark, messages_path, max_files_per_trigger), ["tweet_id", "hashtags", "urls"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        pairs.write(batch, batch_id)
        pairs.commit(batch_id)

    _run(hashtag_url_rows(stream), f"{state_dir}/checkpoint", sink, "append", trigger, "pairs",
         state_partitions=state_partitions)
    return pairs


# Search index ----------------------------------------------------------------------


def compact_postings(post_table: BatchTable) -> int | None:
    """Merge the files of all micro-batches, and the first blocks of each term into one."""
    return post_table.compact(partition_by=POSTINGS_LAYOUT, arrange=merged_blocks)


def maintain_index(
    spark: SparkSession,
    messages_path: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
    state_partitions: int | None = None,
) -> tuple[BatchTable, BatchTable]:
    """Keep the documents table and the term postings of the search index.

    A tweet is indexed once: the stream keeps every indexed tweet id in its
    de-duplication state, so a redelivered or replayed tweet adds nothing.
    Postings of a micro-batch are laid out by term bucket and block, so a search
    reads only the buckets of its terms and, for most keywords, only their best
    postings.  After every ``COMPACT_AFTER`` micro-batches
    or more, their small files are merged.  The number of items indexed per batch is
    logged.
    """
    docs_table = BatchTable(spark, f"{state_dir}/documents", DOCUMENTS_DDL)
    post_table = BatchTable(spark, f"{state_dir}/postings", POSTINGS_DDL)
    # Copies of a message carry the same tweet id, so de-duplicating on the id
    # alone covers both copies and redeliveries with one stateful operator.
    typed = flatten_tweets(parse_messages(message_source(spark, messages_path, max_files_per_trigger)))
    new_docs = typed.select("tweet_id", "text").dropDuplicates(["tweet_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        docs = batch.persist()
        try:
            docs_table.write(docs, batch_id)
            items = docs.count()
            # A shuffle by bucket gives one file per bucket, instead of one per task
            # and bucket.  In large batches every bucket, and so every frequent
            # term, is spread over several files by document.
            parts = 1 + items // DOCUMENTS_PER_FILE
            post = postings(docs).withColumn("bucket", term_bucket("term"))
            post = post.withColumn("part", F.pmod(F.xxhash64("tweet_id"), F.lit(parts)))
            ranked = ranked_blocks(post.repartition(TERM_BUCKETS * parts, "bucket", "part"), "bucket", "part")
            post_table.write(ranked.drop("part"), batch_id, partition_by=POSTINGS_LAYOUT)
        finally:
            docs.unpersist()
        docs_table.commit(batch_id, items)
        post_table.commit(batch_id)
        merged = post_table.compacted_version() or 0
        if batch_id - merged >= max(COMPACT_AFTER, merged // 4):
            compact_postings(post_table)
        log.info("search index batch %s: %s documents indexed", batch_id, items)
        if after_batch is not None:
            after_batch(batch_id)

    _run(new_docs, f"{state_dir}/checkpoint", sink, "append", trigger, "search_index", state_partitions=state_partitions)
    return docs_table, post_table
