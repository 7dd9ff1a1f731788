"""Reports on accounts: how authors change, whom tweets mention, and whose tweets spread."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.functions.scalar import follower_class, utc_day
from plumage.operators.aggregates import top_n_per_group
from plumage.operators.parse import distinct_messages, flatten_tweets, parse_messages, string_of
from plumage.plans.common import FOLLOWER_CLASS_SQL, VALID_TWEETS_SQL, messages, tweets
from plumage.schema import tweet_json_schema
from plumage.session import shared_root
from plumage.sources.tables import read_messages, table_path

# Author history -----------------------------------------------------------------------

STATE = ("screen_name", "user_lang", "follower_class")


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Successive rows of one ``keys`` group with the same state, folded into one row each.

    ``rows`` have columns ``first`` (a struct that orders them), ``tweets`` and the state.
    """
    before = Window.partitionBy(*keys).orderBy("first")
    state = F.struct(*STATE)
    changed = (~F.lag(state).over(before).eqNullSafe(state)).cast("int")
    numbered = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(
        before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "run", *STATE).agg(F.min("first").alias("first"), F.sum("tweets").alias("tweets"))


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each author's screen name, language and follower class, with its time span.

    Tweets are folded per author and hour first.  So an account that writes a
    large share of all tweets brings only its changes, and one row an hour, to
    the window over its whole history.
    """
    t = tweets(spark, data_dir, ["user_id", "screen_name", "user_lang", "followers_count", "broker_ts"],
               extra=["broker_ts"]).where("user_id IS NOT NULL")
    rows = t.select(
        "user_id", "screen_name", "user_lang", follower_class("followers_count").alias("follower_class"),
        F.floor(F.unix_micros("broker_ts") / 3_600_000_000).alias("hour"), F.lit(1).cast("bigint").alias("tweets"),
        F.struct("broker_ts", "kafka_partition", "msg_offset").alias("first"))
    versions = _runs(_runs(rows, "user_id", "hour").drop("run"), "user_id")
    following = F.lead("first.broker_ts").over(Window.partitionBy("user_id").orderBy("run"))
    return versions.select("user_id", F.col("run").cast("int").alias("version"), *STATE,
                           F.col("first.broker_ts").alias("valid_from"), following.alias("valid_to"), "tweets")


# Mentions --------------------------------------------------------------------------

def top_mentions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most mentioned accounts of each UTC day of broker time.

    An account is its id; the name shown is one that was used for it on that day.
    """
    landed = read_messages(spark, table_path(data_dir, "mention_messages"))
    mentions = F.transform("tweet.entities.user_mentions", lambda m: F.struct(
        m["id"].alias("id"), string_of(m["screen_name"]).alias("screen_name")))
    parsed = parse_messages(landed)
    found = distinct_messages(parsed.where("reason IS NULL").select(
        "kafka_partition", "msg_offset", utc_day("broker_ts").alias("day"), mentions.alias("mentions")))
    counts = (found.select("day", F.inline("mentions")).where("id IS NOT NULL")
              .groupBy("day", F.col("id").alias("user_id"))
              .agg(F.max("screen_name").alias("screen_name"), F.count("*").alias("mentions")))
    return top_n_per_group(counts, ["day"], n, "mentions", ["user_id"], rank="rank").select(
        "day", "rank", "user_id", "screen_name", "mentions")


# Retweets --------------------------------------------------------------------------

def _integer_id(tweet: Column) -> Column:
    """The ``id`` of a variant, if it was sent as an integer."""
    found = F.try_variant_get(tweet, "$.id", "variant")
    return F.when(F.schema_of_variant(found) == "BIGINT", F.try_variant_get(tweet, "$.id", "bigint"))


def originals(repeats: DataFrame) -> DataFrame:
    """The end of each chain: (tweet_id, original_id, steps), from one (tweet_id, repeats_id) per retweet.

    Every round doubles the steps that are known, so a chain of n retweets takes
    about log2(n) rounds.  A chain that runs in a circle has no end and is left
    out: once a round ends no chain, no later one will.  Rounds are written to
    ``spark.checkpoint.dir``.
    """
    shared_root(repeats.sparkSession)
    still_open = repeats.select("tweet_id", F.col("repeats_id").alias("original_id"), F.lit(1).alias("steps"),
                                F.lit(False).alias("ended")).checkpoint()
    ended: list[DataFrame] = []
    while True:
        ahead = reduce(DataFrame.union, ended, still_open).select(
            F.col("tweet_id").alias("at"), F.col("original_id").alias("onward"), F.col("steps").alias("more"),
            F.col("ended").alias("arrives"))
        moved = still_open.join(ahead, F.col("original_id") == F.col("at"), "left").select(
            "tweet_id", F.coalesce("onward", "original_id").alias("original_id"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("arrives", F.lit(True)).alias("ended")).checkpoint()
        ended.append(moved.where("ended"))
        still_open = moved.where("NOT ended")
        if ended[-1].isEmpty() or still_open.isEmpty():
            return reduce(DataFrame.union, ended).drop("ended")


def retweet_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets of each original tweet, with retweets of retweets and the longest chain."""
    parsed = parse_messages(messages(spark, data_dir), tweet_json_schema(fields=("retweeted_status",)))
    repeats = (flatten_tweets(parsed, _integer_id(F.col("tweet.retweeted_status")).alias("repeats_id"))
               .where("repeats_id IS NOT NULL").groupBy("tweet_id").agg(F.min("repeats_id").alias("repeats_id")))
    return originals(repeats).groupBy("original_id").agg(
        F.count("*").alias("retweets"), F.count(F.when(F.col("steps") == 1, 1)).alias("direct_retweets"),
        F.max("steps").alias("longest_chain"))


# Reference SQL (DuckDB) ---------------------------------------------------------------

AUTHOR_HISTORY_SQL = VALID_TWEETS_SQL + f""", t AS (
  SELECT user_id, screen_name, user_lang, {FOLLOWER_CLASS_SQL} AS follower_class,
    broker_ts AT TIME ZONE 'UTC' AS landed, kafka_partition, msg_offset FROM valid WHERE user_id IS NOT NULL),
c AS (SELECT *, row_number() OVER w = 1 OR (lag(screen_name) OVER w, lag(user_lang) OVER w, lag(follower_class) OVER w)
    IS DISTINCT FROM (screen_name, user_lang, follower_class) AS changed
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY landed, kafka_partition, msg_offset)),
v AS (SELECT *, (sum(changed::INT) OVER (PARTITION BY user_id ORDER BY landed, kafka_partition, msg_offset))::INT AS version FROM c),
g AS (SELECT user_id, version, screen_name, user_lang, follower_class, min(landed) AS valid_from, count(*)::BIGINT AS tweets
  FROM v GROUP BY ALL)
SELECT user_id, version, screen_name, user_lang, follower_class, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, tweets FROM g"""

TOP_MENTIONS_SQL = VALID_TWEETS_SQL.replace("tweet_messages", "mention_messages") + """, m AS (
  SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, unnest(json_extract(j, '$.entities.user_mentions[*]')) AS m
  FROM checked WHERE reason IS NULL),
c AS (SELECT day, json_extract(m, '$.id')::BIGINT AS user_id, max(json_extract_string(m, '$.screen_name')) AS screen_name,
    count(*)::BIGINT AS mentions FROM m WHERE json_type(m, '$.id') <> 'NULL' GROUP BY ALL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY mentions DESC, user_id))::INT AS rank, user_id, screen_name, mentions
FROM c QUALIFY rank <= 10"""

RETWEET_CHAINS_SQL = VALID_TWEETS_SQL.replace("WITH msg", "WITH RECURSIVE msg") + """, r AS (
  SELECT json_extract(j, '$.id')::BIGINT AS id, min(json_extract(j, '$.retweeted_status.id')::BIGINT) AS parent
  FROM checked WHERE reason IS NULL AND json_type(j, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT') GROUP BY ALL),
walk AS (
  SELECT id, parent AS original_id, 1 AS steps FROM r WHERE parent NOT IN (SELECT id FROM r)
  UNION ALL SELECT r.id, walk.original_id, steps + 1 FROM r JOIN walk ON r.parent = walk.id)
SELECT original_id, count(*)::BIGINT AS retweets, count(*) FILTER (WHERE steps = 1)::BIGINT AS direct_retweets,
  max(steps)::INT AS longest_chain FROM walk GROUP BY ALL"""
