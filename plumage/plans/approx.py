"""Approximate answers from compact summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import sketches as K
from plumage.operators.filters import only_geo
from plumage.operators.parse import flatten_tweets, hashtag_rows, parse_messages
from plumage.plans.common import messages, requests, tweets
from plumage.sources.tables import request_stream

# Relative standard deviation of the HyperLogLog++ estimates.
SKETCH_BITS = 12  # of a HyperLogLog sketch; its lists are near exact while small


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter hashtags (support 1% of hashtag rows, counts within 0.1%)."""
    rows = hashtag_rows(tweets(spark, data_dir, ["hashtags"]))
    return K.heavy_hitters(rows, "content_name", support=0.01, error=0.001)


def _valid_without_dedup(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    # Copies of a message are identical, so distinct counts need no de-duplication.
    return flatten_tweets(parse_messages(messages(spark, data_dir))).select(*cols)


def approx_distinct_authors_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct user ids per hashtag text."""
    rows = hashtag_rows(_valid_without_dedup(spark, data_dir, "user_id", "hashtags"), "user_id")
    return rows.groupBy("content_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).cast("long").alias("est_authors"))


def approx_distinct_hashtags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtag texts per country code."""
    geo = only_geo(_valid_without_dedup(spark, data_dir, "country_code", "hashtags"))
    rows = hashtag_rows(geo.withColumnRenamed("country_code", "country"), "country")
    return rows.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("content_name", F.lit(SKETCH_BITS))).cast("long").alias("est_hashtags"))


def approx_hashtag_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag_count requests answered from a count-min sketch of all hashtag rows."""
    width, depth = K.count_min_sizes(error=0.001, failure=0.001)
    rows = hashtag_rows(tweets(spark, data_dir, ["hashtags"]))
    sketch = K.count_min_cells(rows, "content_name", width, depth)
    asked = request_stream(requests(spark, data_dir), "hashtag_count")
    return K.count_min_lookup(asked, "args", sketch, width, depth).select("request_id", "args", "est_count")
