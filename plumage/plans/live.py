"""Jobs that keep live tables from the message stream and answer from them.

Each public function runs its streaming job over everything landed so far
(trigger ``availableNow``) with a fresh checkpoint under the session's shared
folder, then reads what the job committed.  A long-running deployment calls
the same job functions in :mod:`plumage.streaming.jobs` with a fixed folder
and a processing-time trigger, and points readers at that folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators.joins import lookup_counts
from plumage.operators.aggregates import constants_fanout
from plumage.plans import counts as C
from plumage.plans.common import VALID_TWEETS_SQL, messages, requests
from plumage.schema import FOLLOWER_CLASSES
from plumage.session import fresh_dir, lasting_dir
from plumage.sources.tables import request_stream, table_path
from plumage.streaming import daily, deletions, jobs, service
from plumage.streaming.tables import CountTable

COUNT_BATCHES = 8  # micro-batches whose files are folded into one version

KEY_TYPES = {
    C.CLASS_HASHTAGS.name: ["string", "string"],
    C.COUNTRY_HASHTAGS.name: ["string", "string"],
    C.ACTORS.name: ["string"],
    C.HASHTAGS.name: ["string"],
}


def count_table(spark: SparkSession, data_dir: str, definition, **job_options) -> CountTable:
    """Run the streaming count job of ``definition`` and return its table."""
    return jobs.maintain_counts(
        spark,
        table_path(data_dir, "tweet_messages"),
        fresh_dir(spark, definition.name),
        definition,
        KEY_TYPES[definition.name],
        **{"state_partitions": jobs.default_state_partitions(spark), **job_options},
    )


# Count tables ------------------------------------------------------------------------

def maintain_class_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time hashtag counts per follower class for English-language users."""
    return count_table(spark, data_dir, C.CLASS_HASHTAGS).snapshot()


def maintain_country_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time hashtag counts per place country code."""
    return count_table(spark, data_dir, C.COUNTRY_HASHTAGS).snapshot()


def maintain_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time number of valid tweet messages per author screen name."""
    return count_table(spark, data_dir, C.ACTORS).snapshot()


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count per hashtag over the live stream, with no expiry."""
    return count_table(spark, data_dir, C.HASHTAGS, by_ranges=True).snapshot()


def state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key that the country-hashtag count job holds in its streaming state."""
    state_dir = fresh_dir(spark, "state-scan")
    jobs.maintain_counts(spark, table_path(data_dir, "tweet_messages"), state_dir, C.COUNTRY_HASHTAGS,
                         KEY_TYPES[C.COUNTRY_HASHTAGS.name], state_partitions=jobs.default_state_partitions(spark))
    return service.state_rows(spark, f"{state_dir}/checkpoint").select("country", "content_name")


def compact_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country-hashtag count table, read after folding its batch files into one version.

    The landed files are taken in up to ``COUNT_BATCHES`` micro-batches.  Batches of
    one file each would leave most cores idle, and every batch has a fixed cost.
    """
    files = len(messages(spark, data_dir).inputFiles())
    table = count_table(spark, data_dir, C.COUNTRY_HASHTAGS,
                        max_files_per_trigger=max(1, math.ceil(files / COUNT_BATCHES)))
    table.compact_counts()
    return table.snapshot()


def daily_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per UTC day of writing, split by whether the tweet landed before the day was over.

    The days that the stream finished are read as they were published and corrected; the last
    ones, still open when the stream ends, follow as counted so far.
    """
    state_dir = fresh_dir(spark, "daily")
    daily.publish_days(spark, table_path(data_dir, "tweet_messages"), state_dir, C.DAILY_HASHTAGS,
                       state_partitions=jobs.default_state_partitions(spark))
    counts = daily.published_days(spark, state_dir).unionByName(daily.open_days(spark, state_dir))
    return counts.withColumn("total", F.col("on_time") + F.col("late"))


# Rankings from the live tables -----------------------------------------------------

def global_top_hashtags(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top n (follower class, hashtag) counts of English-language users."""
    return C.rank_global_top(maintain_class_hashtag_counts(spark, data_dir), n)


def top_hashtag_by_follower_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most used hashtag of each follower class, English-language users."""
    return C.rank_top_per_class(maintain_class_hashtag_counts(spark, data_dir), 1)


def top_hashtags_by_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most used hashtags of each place country code, all languages."""
    return C.rank_top_per_country(maintain_country_hashtag_counts(spark, data_dir), n)


# Lookups from the live tables ------------------------------------------------------

def class_fanout(requests_df: DataFrame) -> DataFrame:
    """Each hashtag_count request once per follower class."""
    return constants_fanout(requests_df, "follower_class", FOLLOWER_CLASSES)


def hashtag_count_by_follower_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag_count request's English-language count in each of the four classes."""
    counts = maintain_class_hashtag_counts(spark, data_dir)
    asked = class_fanout(request_stream(requests(spark, data_dir), "hashtag_count"))
    answered = lookup_counts(asked, ["args", "follower_class"], counts, ["content_name", "follower_class"])
    return answered.select("request_id", "args", "follower_class", "count")


def count_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count_per_actor request's number of valid tweets by that screen name."""
    counts = maintain_actor_counts(spark, data_dir)
    asked = request_stream(requests(spark, data_dir), "count_per_actor")
    return lookup_counts(asked, ["args"], counts, ["actor"]).select("request_id", "args", "count")


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag_count request's all-time count over all languages and classes."""
    counts = C.batch_counts(spark, data_dir, C.HASHTAGS)
    asked = request_stream(requests(spark, data_dir), "hashtag_count")
    return lookup_counts(asked, ["args"], counts, ["content_name"]).select("request_id", "args", "count")


def request_rows(spark: SparkSession, data_dir: str, function_name: str = "hashtag_count") -> DataFrame:
    """Requests for one named function as (request_id, args)."""
    return request_stream(requests(spark, data_dir), function_name)


def constants_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag_count request repeated once per follower class."""
    return class_fanout(request_rows(spark, data_dir, "hashtag_count"))


# The whole service ----------------------------------------------------------------------

def request_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the requests of all functions, from one state that later runs on the same folder resume."""
    state_dir = lasting_dir(spark, "service", data_dir)
    service.update(spark, table_path(data_dir, "tweet_messages"), state_dir,
                   state_partitions=jobs.default_state_partitions(spark))
    return service.answer(spark, requests(spark, data_dir), state_dir)


def purge_deleted_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tweets, free of all that their authors deleted."""
    state_dir = fresh_dir(spark, "tweets")
    deletions.keep_tweets(spark, table_path(data_dir, "tweet_messages"), state_dir)
    return deletions.stored_tweets(spark, state_dir)


# Stream taps and typed ingest ------------------------------------------------------

def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of valid tweets written by the streaming ingest job."""
    tweets_table, _ = jobs.ingest(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "ingest"),
                                    state_partitions=jobs.default_state_partitions(spark))
    return tweets_table.read()


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages written by the streaming ingest job."""
    _, quarantine = jobs.ingest(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "ingest"),
                                    state_partitions=jobs.default_state_partitions(spark))
    return quarantine.read()


def recovered_from_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tweets recovered from the quarantine table of the streaming ingest job."""
    state_dir = fresh_dir(spark, "ingest")
    jobs.ingest(spark, table_path(data_dir, "tweet_messages"), state_dir,
                state_partitions=jobs.default_state_partitions(spark))
    return jobs.recover(spark, state_dir).read()


def hashtag_url_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of each tweet with every URL of the same tweet, as appended by the streaming job."""
    return jobs.pair_contents(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "pairs"),
                              state_partitions=jobs.default_state_partitions(spark)).read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message stream as read: partition, offset, broker time, value."""
    return jobs.raw_stream(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "raw"),
                           state_partitions=jobs.default_state_partitions(spark)).read()


def stream_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message as logged by the tap, unparsed."""
    return jobs.tap(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "tap"),
                    state_partitions=jobs.default_state_partitions(spark)).read()


def partition_trace(spark: SparkSession, data_dir: str, label: str = "tweets") -> DataFrame:
    """Every raw message tagged with a label and the partition that processed it."""
    trace = jobs.tap(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "trace"), label=label,
                     state_partitions=jobs.default_state_partitions(spark))
    return trace.read().select("kafka_partition", "msg_offset", "value", "label", "partition_id", "partition_count")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both branches of the fan-out job: hashtag rows and URL rows."""
    hashtags, urls = jobs.fanout(spark, table_path(data_dir, "tweet_messages"), fresh_dir(spark, "fanout"),
                                 state_partitions=jobs.default_state_partitions(spark))
    return (
        hashtags.read().select(F.lit("hashtag").alias("branch"), "tweet_id", "content_name")
        .unionByName(urls.read().select(F.lit("url").alias("branch"), "tweet_id", "content_name"))
    )


# Reference SQL (DuckDB) ---------------------------------------------------------------

_CLASSES = "(VALUES ('< 100'), ('< 10K'), ('< 100K'), ('>= 100K')) AS k(follower_class)"

HASHTAG_COUNT_BY_FOLLOWER_CLASS_SQL = C.CLASS_HASHTAG_COUNTS_SQL + f"""
SELECT r.request_id, r.args, k.follower_class, c.count
FROM rpc_requests r, {_CLASSES}
LEFT JOIN counts c ON c.content_name = r.args AND c.follower_class = k.follower_class
WHERE r.function_name = 'hashtag_count'"""
COUNT_PER_ACTOR_SQL = C.ACTOR_COUNTS_SQL + """
SELECT r.request_id, r.args, c.count FROM rpc_requests r LEFT JOIN counts c ON c.actor = r.args
WHERE r.function_name = 'count_per_actor'"""
STATE_LOOKUP_SQL = C.HASHTAG_COUNTS_SQL + """
SELECT r.request_id, r.args, c.count FROM rpc_requests r LEFT JOIN counts c ON c.content_name = r.args
WHERE r.function_name = 'hashtag_count'"""
REQUEST_STREAM_SQL = "SELECT request_id, args FROM rpc_requests WHERE function_name = 'hashtag_count'"
CONSTANTS_FANOUT_SQL = f"""SELECT r.request_id, r.args, k.follower_class FROM rpc_requests r, {_CLASSES}
WHERE r.function_name = 'hashtag_count'"""
INGEST_TWEETS_SQL = VALID_TWEETS_SQL + """SELECT kafka_partition, msg_offset, tweet_id, created_at, text, user_id,
  screen_name, user_lang, followers_count, country_code, has_place, hashtags, urls FROM valid"""
STREAM_INGEST_SQL = """SELECT kafka_partition, msg_offset, broker_ts AT TIME ZONE 'UTC' AS broker_ts, value
FROM tweet_messages"""
STREAM_TAP_SQL = "SELECT kafka_partition, msg_offset, value FROM tweet_messages"
STREAM_FANOUT_SQL = VALID_TWEETS_SQL + """SELECT 'hashtag' AS branch, tweet_id, unnest(hashtags) AS content_name FROM valid
UNION ALL SELECT 'url', tweet_id, unnest(urls) FROM valid"""
PURGE_DELETED_TWEETS_SQL = VALID_TWEETS_SQL + """, deleted AS (
  SELECT DISTINCT json_extract(j, '$.delete.status.id')::BIGINT AS tweet_id FROM typed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT tweet_id, user_id, text FROM valid WHERE tweet_id NOT IN (SELECT tweet_id FROM deleted)
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY kafka_partition, msg_offset) = 1"""
_SENT = "kafka_partition, msg_offset, value, broker_ts FROM tweet_messages"
_REPAIRED = r"""kafka_partition, msg_offset,
    regexp_replace(value, '"followers_count"\s*:\s*"(-?[0-9]+)"', '"followers_count":\1') AS value, broker_ts FROM tweet_messages"""
RECOVERED_SQL = f"""SELECT * FROM ({INGEST_TWEETS_SQL.replace(_SENT, _REPAIRED)}) AS repaired
ANTI JOIN ({VALID_TWEETS_SQL} SELECT kafka_partition, msg_offset FROM valid) AS sent USING (kafka_partition, msg_offset)"""
