"""Suggestions for count lookups that find nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators.suggest import nearest_names
from plumage.plans.common import VALID_TWEETS_SQL, requests, tweets

HASHTAGS, ACTORS = "hashtag_count", "count_per_actor"  # request functions


def countable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that count lookups can find, with their number of tweets: (scope, name, weight).

    These are hashtags of authors who write in English, and authors' screen names.
    """
    t = tweets(spark, data_dir, ["tweet_id", "user_lang", "screen_name", "hashtags"])

    def scoped(scope: str, names) -> F.Column:
        return F.transform(names, lambda name: F.struct(F.lit(scope).alias("scope"), name.alias("name")))

    english = F.when(F.col("user_lang") == "en", F.col("hashtags"))
    names = F.concat(scoped(ACTORS, F.array("screen_name")), F.coalesce(scoped(HASHTAGS, english), F.array()))
    return (t.select("tweet_id", F.inline(names)).where("name IS NOT NULL")
            .groupBy("scope", "name").agg(F.count_distinct("tweet_id").alias("weight")))


def missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag and author lookups for unknown names, each with the name that was probably meant."""
    asked = requests(spark, data_dir).where(F.col("function_name").isin(HASHTAGS, ACTORS)).select(
        "request_id", F.col("function_name").alias("scope"), "args")
    found = nearest_names(asked, countable_names(spark, data_dir))
    return asked.join(found, ["scope", "args"], "left").where("known IS NULL OR NOT known").select(
        "request_id", F.col("scope").alias("function_name"), "args", "suggestion")


# Reference SQL (DuckDB): compares every lookup with every name.  lower() leaves 'İ' alone there.
MISSED_LOOKUPS_SQL = VALID_TWEETS_SQL + """, names AS (
  SELECT scope, name, lower(replace(name, 'İ', 'i' || chr(775))) AS t, count(DISTINCT tweet_id) AS weight
  FROM (SELECT 'count_per_actor' AS scope, screen_name AS name, tweet_id FROM valid
        UNION ALL SELECT 'hashtag_count', unnest(hashtags), tweet_id FROM valid WHERE user_lang = 'en')
  WHERE name IS NOT NULL GROUP BY ALL),
missed AS (
  SELECT request_id, function_name, args,
         regexp_replace(trim(lower(replace(args, 'İ', 'i' || chr(775)))), '^[#@]', '') AS s
  FROM rpc_requests r WHERE function_name IN ('hashtag_count', 'count_per_actor')
    AND NOT EXISTS (SELECT 1 FROM names n WHERE n.scope = r.function_name AND n.name = r.args)),
near AS (
  SELECT DISTINCT scope, s, name, weight, s <> t AS off
  FROM (SELECT DISTINCT function_name AS scope, s FROM missed WHERE s <> '') JOIN names USING (scope)
  WHERE s = t OR (abs(length(s) - length(t)) <= 1 AND len(list_filter(range(1, greatest(length(s), length(t)) + 1),
    lambda i: CASE WHEN length(s) >= length(t) THEN left(s, i - 1) || substring(s, i + 1) ELSE s END
            = CASE WHEN length(t) >= length(s) THEN left(t, i - 1) || substring(t, i + 1) ELSE t END)) > 0)),
best AS (
  SELECT scope, s, name FROM near
  QUALIFY row_number() OVER (PARTITION BY scope, s ORDER BY off, weight DESC, name) = 1)
SELECT request_id, function_name, args, name AS suggestion
FROM missed LEFT JOIN best ON best.scope = missed.function_name AND best.s = missed.s"""
