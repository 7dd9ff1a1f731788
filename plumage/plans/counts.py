"""The count tables and the rankings and lookups answered from them.

A *count definition* says which tweet columns it needs, how a typed tweet
becomes rows to count, and the key columns.  The same definition feeds the
batch computation here and the restart-safe streaming job in
:mod:`plumage.streaming.jobs`, so both always agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.scalar import created_time, follower_class, utc_day
from plumage.operators.aggregates import frequency_map, grouped_count, top_n, top_n_per_group
from plumage.operators.filters import only_english, only_geo
from plumage.operators.parse import hashtag_rows, hashtag_url_rows, raw_hashtag_texts, url_rows
from plumage.plans.common import FOLLOWER_CLASS_SQL, VALID_TWEETS_SQL, tweets


@dataclass(frozen=True)
class CountDefinition:
    name: str
    columns: Sequence[str]
    rows: Callable[..., DataFrame]  # (typed tweets, *carried columns) -> rows to count
    keys: Sequence[str]
    extra: Sequence[str] = ()  # of the columns, those of the message itself


def _class_hashtags(t: DataFrame, *carry: str) -> DataFrame:
    english = only_english(t).withColumn("follower_class", follower_class("followers_count"))
    return hashtag_rows(english, *carry, "follower_class")


def _country_hashtags(t: DataFrame, *carry: str) -> DataFrame:
    return hashtag_rows(only_geo(t).withColumnRenamed("country_code", "country"), *carry, "country")


def _actors(t: DataFrame, *carry: str) -> DataFrame:
    return t.where(F.col("screen_name").isNotNull()).select(*carry, F.col("screen_name").alias("actor"))


def _hashtags(t: DataFrame, *carry: str) -> DataFrame:
    return hashtag_rows(t, *carry)


def _daily_hashtags(t: DataFrame, *carry: str) -> DataFrame:
    day = utc_day(created_time("created_at"))
    dated = t.withColumn("day", day).where("day IS NOT NULL")
    return hashtag_rows(dated.withColumn("late", utc_day("broker_ts") > F.col("day")), *carry, "day", "late")


CLASS_HASHTAGS = CountDefinition(
    "class_hashtag_counts", ["user_lang", "followers_count", "hashtags"], _class_hashtags,
    ["follower_class", "content_name"],
)
COUNTRY_HASHTAGS = CountDefinition(
    "country_hashtag_counts", ["country_code", "hashtags"], _country_hashtags, ["country", "content_name"]
)
ACTORS = CountDefinition("actor_counts", ["screen_name"], _actors, ["actor"])
HASHTAGS = CountDefinition("hashtag_counts", ["hashtags"], _hashtags, ["content_name"])

DAILY_HASHTAGS = CountDefinition(
    "daily_hashtag_counts", ["created_at", "hashtags", "broker_ts"], _daily_hashtags, ["day", "content_name", "late"],
    extra=["broker_ts"],
)


def batch_counts(spark: SparkSession, data_dir: str, definition: CountDefinition) -> DataFrame:
    """The count table of ``definition`` computed over the whole table at once."""
    t = tweets(spark, data_dir, definition.columns, definition.extra)
    return grouped_count(definition.rows(t), definition.keys)


# Rankings answered from a count table -------------------------------------------------

def rank_global_top(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top n (class, hashtag) counts, classes not summed."""
    return top_n(counts, n, "count", ["content_name", "follower_class"]).select("content_name", "count")


def rank_top_per_class(counts: DataFrame, n: int = 1) -> DataFrame:
    return top_n_per_group(counts, ["follower_class"], n, "count", ["content_name"]).select(
        "follower_class", "content_name", "count"
    )


def rank_top_per_country(counts: DataFrame, n: int = 3) -> DataFrame:
    return top_n_per_group(counts, ["country"], n, "count", ["content_name"]).select(
        "country", "content_name", "count"
    )


def true_global_top_hashtags(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most used hashtags over all valid tweets, languages and classes summed."""
    counts = batch_counts(spark, data_dir, HASHTAGS)
    return top_n(counts, n, "count", ["content_name"], rank="rank").select("rank", "content_name", "count")


def top_urls(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most shared links, counted per exact URL string."""
    rows = url_rows(tweets(spark, data_dir, ["urls"]))
    return top_n(grouped_count(rows, ["url"]), n, "count", ["url"], rank="rank").select("rank", "url", "count")


def top_authors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n screen names with the most valid tweet messages."""
    counts = grouped_count(_actors(tweets(spark, data_dir, ["screen_name"])), ["actor"])
    ranked = top_n(counts, n, "count", ["actor"], rank="rank")
    return ranked.select(F.col("actor").alias("screen_name"), "count", "rank")


def messages_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweet messages per author interface language (null is a group)."""
    return grouped_count(tweets(spark, data_dir, ["user_lang"]), ["user_lang"])


def top_hashtags_per_language(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most used hashtags per author language."""
    rows = hashtag_rows(tweets(spark, data_dir, ["user_lang", "hashtags"]), "user_lang")
    counts = grouped_count(rows, ["user_lang", "content_name"])
    return top_n_per_group(counts, ["user_lang"], n, "count", ["content_name"]).select(
        "user_lang", "content_name", "count"
    )


def tweets_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweets per country code, and how many of them are by English-language users."""
    geo = only_geo(tweets(spark, data_dir, ["country_code", "user_lang"]))
    return geo.groupBy(F.col("country_code").alias("country")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("user_lang") == "en", 1)).alias("english_tweets"),
    )


# Reference SQL (DuckDB) ---------------------------------------------------------------

_V = VALID_TWEETS_SQL
_HASHTAGS = ", h AS (SELECT *, unnest(hashtags) AS content_name FROM valid)"

CLASS_HASHTAG_COUNTS_SQL = _V + _HASHTAGS + f""", counts AS (
  SELECT {FOLLOWER_CLASS_SQL} AS follower_class, content_name, count(*)::BIGINT AS count
  FROM h WHERE user_lang = 'en' GROUP BY ALL)"""
COUNTRY_HASHTAG_COUNTS_SQL = _V + _HASHTAGS + """, counts AS (
  SELECT country_code AS country, content_name, count(*)::BIGINT AS count
  FROM h WHERE country_code IS NOT NULL GROUP BY ALL)"""
ACTOR_COUNTS_SQL = _V + """, counts AS (
  SELECT screen_name AS actor, count(*)::BIGINT AS count FROM valid WHERE screen_name IS NOT NULL GROUP BY ALL)"""
HASHTAG_COUNTS_SQL = _V + _HASHTAGS + """, counts AS (
  SELECT content_name, count(*)::BIGINT AS count FROM h GROUP BY ALL)"""

TRUE_GLOBAL_TOP_HASHTAGS_SQL = HASHTAG_COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, content_name) AS INTEGER) AS rank, content_name, count
FROM counts ORDER BY count DESC, content_name LIMIT 20"""
TOP_URLS_SQL = _V + """, u AS (SELECT unnest(urls) AS url FROM valid),
counts AS (SELECT url, count(*)::BIGINT AS count FROM u GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, url) AS INTEGER) AS rank, url, count
FROM counts ORDER BY count DESC, url LIMIT 10"""
TOP_AUTHORS_SQL = ACTOR_COUNTS_SQL + """
SELECT actor AS screen_name, count, CAST(row_number() OVER (ORDER BY count DESC, actor) AS INTEGER) AS rank
FROM counts ORDER BY count DESC, actor LIMIT 10"""
MESSAGES_PER_LANGUAGE_SQL = _V + "SELECT user_lang, count(*)::BIGINT AS count FROM valid GROUP BY ALL"
TOP_HASHTAGS_PER_LANGUAGE_SQL = _V + _HASHTAGS + """, counts AS (
  SELECT user_lang, content_name, count(*)::BIGINT AS count FROM h GROUP BY ALL)
SELECT user_lang, content_name, count FROM counts
QUALIFY row_number() OVER (PARTITION BY user_lang ORDER BY count DESC, content_name) <= 3"""
TWEETS_PER_COUNTRY_SQL = _V + """SELECT country_code AS country, count(*)::BIGINT AS tweets,
  count(*) FILTER (WHERE user_lang = 'en')::BIGINT AS english_tweets
FROM valid WHERE country_code IS NOT NULL GROUP BY ALL"""
GLOBAL_TOP_HASHTAGS_SQL = CLASS_HASHTAG_COUNTS_SQL + """
SELECT content_name, count FROM counts ORDER BY count DESC, content_name, follower_class LIMIT 5"""
TOP_HASHTAG_BY_FOLLOWER_CLASS_SQL = CLASS_HASHTAG_COUNTS_SQL + """
SELECT follower_class, content_name, count FROM counts
QUALIFY row_number() OVER (PARTITION BY follower_class ORDER BY count DESC, content_name) = 1"""
TOP_HASHTAGS_BY_COUNTRY_SQL = COUNTRY_HASHTAG_COUNTS_SQL + """
SELECT country, content_name, count FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY count DESC, content_name) <= 3"""


# Pairs, co-occurrence and frequency maps ------------------------------------------------

def hashtag_url_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of each tweet paired with every URL of the same tweet."""
    return hashtag_url_rows(tweets(spark, data_dir, ["tweet_id", "hashtags", "urls"]))


def hashtag_url_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each (hashtag, url) pair occurs within a tweet message."""
    return grouped_count(hashtag_url_pairs(spark, data_dir), ["hashtag", "url"])


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of different hashtags, the messages that use both.

    Pairs are formed inside each message from its sorted distinct tags, so
    each message emits its own pairs only and never meets another message's."""
    t = tweets(spark, data_dir, ["hashtags"]).select(F.array_sort(F.array_distinct("hashtags")).alias("tags"))
    pairs = F.flatten(F.transform(
        "tags",
        lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
    ))
    rows = t.where(F.size("tags") >= 2).select(F.inline(pairs))
    return rows.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("tweets"))


def hashtag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One frequency map of hashtag texts per author language, with null texts counted apart."""
    t = tweets(spark, data_dir, ["user_lang", "raw_hashtags"], extra=[raw_hashtag_texts()])
    entries = t.select("user_lang", F.explode("raw_hashtags").alias("text"))
    return frequency_map(entries, ["user_lang"], "text").select("user_lang", "counts", "null_count")


HASHTAG_URL_PAIRS_SQL = _V + """, h AS (SELECT tweet_id, unnest(hashtags) AS hashtag, urls FROM valid)
SELECT tweet_id, hashtag, unnest(urls) AS url FROM h"""
HASHTAG_URL_PAIR_COUNTS_SQL = _V + """, h AS (SELECT tweet_id, unnest(hashtags) AS hashtag, urls FROM valid),
p AS (SELECT hashtag, unnest(urls) AS url FROM h)
SELECT hashtag, url, count(*)::BIGINT AS count FROM p GROUP BY ALL"""
HASHTAG_COOCCURRENCE_SQL = _V + """, t AS (SELECT kafka_partition, msg_offset, unnest(list_distinct(hashtags)) AS tag FROM valid)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS tweets
FROM t a JOIN t b ON a.kafka_partition = b.kafka_partition AND a.msg_offset = b.msg_offset AND a.tag < b.tag
GROUP BY ALL"""
DAILY_HASHTAG_REPORT_SQL = _V + """, t AS (
  SELECT CAST(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS DATE) AS day,
    broker_ts AT TIME ZONE 'UTC' AS landed, unnest(hashtags) AS content_name FROM valid)
SELECT day, content_name, count(*) FILTER (WHERE landed < day + INTERVAL 1 DAY)::BIGINT AS on_time,
  count(*) FILTER (WHERE landed >= day + INTERVAL 1 DAY)::BIGINT AS late, count(*)::BIGINT AS total
FROM t WHERE day IS NOT NULL GROUP BY ALL"""
STRING_COUNTER_SQL = _V + """, e AS (SELECT user_lang, unnest(raw_hashtags) AS text FROM valid),
c AS (SELECT user_lang, text, count(*)::BIGINT AS n FROM e GROUP BY ALL)
SELECT user_lang, map_from_entries(list(struct_pack(k := text, v := n)) FILTER (WHERE text IS NOT NULL)) AS counts,
  coalesce(sum(n) FILTER (WHERE text IS NULL), 0)::BIGINT AS null_count
FROM c GROUP BY user_lang"""
