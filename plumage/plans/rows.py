"""Row-level jobs over the valid tweets: projections, filters and extractors.

Each returns one row per valid tweet message (or per content item), with
copies of a message landed twice removed and retried messages under another
offset kept, since they are separate messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.scalar import (
    divide_as_double,
    number_or_null,
    split_literal,
    to_upper,
    with_default,
)
from plumage.operators.filters import only_english, only_geo, only_hashtags, only_urls, regex_filter
from plumage.operators.parse import (
    content_rows,
    counts_as_text,
    distinct_messages,
    hashtag_rows,
    rejected_messages,
    with_follower_class,
)
from plumage.plans.common import FOLLOWER_CLASS_SQL, VALID_TWEETS_SQL, messages, tweets

SCREEN_NAME_PATTERN = "[a-z]+_[a-z]+_bot"
DEFAULT_COUNTRY = "unknown"
SEPARATOR = " "


def parse_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table of valid tweets with their nested fields flattened."""
    return tweets(
        spark,
        data_dir,
        ["tweet_id", "created_at", "text", "user_id", "screen_name", "user_lang",
         "followers_count", "has_place", "country_code"],
    )


def rejected_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not valid tweets, with the reason they were rejected."""
    return distinct_messages(rejected_messages(messages(spark, data_dir)))


def explode_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag or URL of each valid tweet message."""
    return content_rows(tweets(spark, data_dir, ["tweet_id", "hashtags", "urls"]))


def extract_tweet_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content rows with the exact 64-bit id of the tweet they came from."""
    return explode_contents(spark, data_dir).select("content_type", "content_name", "tweet_id")


def extract_content_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content rows with the hashtag text or URL."""
    return explode_contents(spark, data_dir).select("tweet_id", "content_type", "content_name")


def only_hashtags_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashtag rows among the content rows."""
    return only_hashtags(explode_contents(spark, data_dir)).select("tweet_id", "content_name")


def only_urls_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL rows among the content rows."""
    return only_urls(explode_contents(spark, data_dir)).select("tweet_id", "content_name")


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """(country, hashtag) for each hashtag of a tweet with a country code."""
    geo = only_geo(tweets(spark, data_dir, ["country_code", "hashtags"]))
    return hashtag_rows(geo.withColumnRenamed("country_code", "country"), "country")


def follower_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tweet message's follower count and follower class."""
    return with_follower_class(tweets(spark, data_dir, ["followers_count"])).select(
        "kafka_partition", "msg_offset", "followers_count", "follower_class"
    )


def project_fields(spark: SparkSession, data_dir: str, fields=("screen_name", "tweet_id")) -> DataFrame:
    """Chosen fields of the valid tweets, in the given order, duplicates kept."""
    return tweets(spark, data_dir, list(fields)).select(*fields)


def english_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweet messages whose author's language is exactly ``en``."""
    return only_english(tweets(spark, data_dir, ["tweet_id", "user_lang"]))


def geo_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweet messages with a place that has a country code."""
    return only_geo(tweets(spark, data_dir, ["tweet_id", "country_code"]))


def screen_name_matches(spark: SparkSession, data_dir: str, pattern: str = SCREEN_NAME_PATTERN) -> DataFrame:
    """Valid tweet messages whose screen name matches ``pattern`` as a whole."""
    return regex_filter(tweets(spark, data_dir, ["screen_name"]), "screen_name", pattern)


def country_or_default(spark: SparkSession, data_dir: str, default: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each valid tweet message's country code, or ``default`` when missing."""
    return tweets(spark, data_dir, ["country_code"]).select(
        "kafka_partition", "msg_offset", with_default("country_code", default).alias("country")
    )


def split_text(spark: SparkSession, data_dir: str, separator: str = SEPARATOR) -> DataFrame:
    """One row per piece of each tweet text split at a literal separator."""
    texts = tweets(spark, data_dir, ["text"]).where(F.col("text").isNotNull())
    return texts.select(
        "kafka_partition",
        "msg_offset",
        F.posexplode(split_literal("text", separator)).alias("pos", "token"),
    )


def upper_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag row with its full Unicode upper case."""
    rows = hashtag_rows(tweets(spark, data_dir, ["tweet_id", "hashtags"]), "tweet_id")
    return rows.withColumn("upper_name", to_upper("content_name"))


def favourites_per_retweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """favorite_count / retweet_count of each valid tweet as an IEEE double."""
    counts = tweets(spark, data_dir, ["retweet_count", "favorite_count"], extra=counts_as_text())
    return counts.select(
        "kafka_partition",
        "msg_offset",
        divide_as_double(number_or_null("favorite_count"), number_or_null("retweet_count")).alias("ratio"),
    )


# Reference SQL (DuckDB) of the jobs above ----------------------------------------

_V = VALID_TWEETS_SQL
_HASHTAG_ROWS = ", h AS (SELECT tweet_id, unnest(hashtags) AS content_name FROM valid)"
_URL_ROWS = ", u AS (SELECT tweet_id, unnest(urls) AS content_name FROM valid)"
_CONTENTS = (
    _HASHTAG_ROWS + _URL_ROWS + ", c AS (SELECT tweet_id, 'hashtag' AS content_type, content_name FROM h"
    " UNION ALL SELECT tweet_id, 'url', content_name FROM u)"
)

PARSE_TWEETS_SQL = _V + """SELECT kafka_partition, msg_offset, tweet_id, created_at, text, user_id,
  screen_name, user_lang, followers_count, has_place, country_code FROM valid"""
REJECTED_TWEETS_SQL = _V + "SELECT kafka_partition, msg_offset, value, reason FROM checked WHERE reason IS NOT NULL"
EXPLODE_CONTENTS_SQL = _V + _CONTENTS + " SELECT tweet_id, content_type, content_name FROM c"
EXTRACT_TWEET_ID_SQL = _V + _CONTENTS + " SELECT content_type, content_name, tweet_id FROM c"
EXTRACT_CONTENT_NAME_SQL = EXPLODE_CONTENTS_SQL
ONLY_HASHTAGS_SQL = _V + _CONTENTS + " SELECT tweet_id, content_name FROM c WHERE content_type = 'hashtag'"
ONLY_URLS_SQL = _V + _CONTENTS + " SELECT tweet_id, content_name FROM c WHERE content_type = 'url'"
EXTRACT_LOCATION_SQL = _V + """SELECT country_code AS country, unnest(hashtags) AS content_name
  FROM valid WHERE country_code IS NOT NULL"""
FOLLOWER_CLASS_SQL_QUERY = _V + f"""SELECT kafka_partition, msg_offset, followers_count,
  {FOLLOWER_CLASS_SQL} AS follower_class FROM valid"""
PROJECT_FIELDS_SQL = _V + "SELECT screen_name, tweet_id FROM valid"
ONLY_ENGLISH_SQL = _V + "SELECT kafka_partition, msg_offset, tweet_id, user_lang FROM valid WHERE user_lang = 'en'"
ONLY_GEO_SQL = _V + """SELECT kafka_partition, msg_offset, tweet_id, country_code FROM valid
  WHERE country_code IS NOT NULL"""
REGEX_FILTER_SQL = _V + f"""SELECT kafka_partition, msg_offset, screen_name FROM valid
  WHERE regexp_full_match(screen_name, '{SCREEN_NAME_PATTERN}')"""
WITH_DEFAULT_SQL = _V + f"""SELECT kafka_partition, msg_offset, coalesce(country_code, '{DEFAULT_COUNTRY}') AS country
  FROM valid"""
SPLIT_TOKENS_SQL = _V + """SELECT kafka_partition, msg_offset, CAST(g.i - 1 AS INTEGER) AS pos, g.token
  FROM valid, LATERAL (SELECT unnest(string_split(text, ' ')) AS token,
                              generate_subscripts(string_split(text, ' '), 1) AS i) g
  WHERE text IS NOT NULL"""
TO_UPPER_SQL = _V + _HASHTAG_ROWS + """ SELECT tweet_id, content_name,
  upper(replace(content_name, 'ß', 'SS')) AS upper_name FROM h"""
DIVIDE_AS_DOUBLE_SQL = _V + """SELECT kafka_partition, msg_offset,
  CASE WHEN json_type(favorite_count) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(retweet_count) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CASE WHEN retweet_count::DOUBLE = 0 AND favorite_count::DOUBLE = 0 THEN 'NaN'::DOUBLE
                 WHEN retweet_count::DOUBLE = 0 THEN sign(favorite_count::DOUBLE) * 'Infinity'::DOUBLE
                 ELSE favorite_count::DOUBLE / retweet_count::DOUBLE END END AS ratio
  FROM valid"""
