"""Row filters over typed tweets and content rows.

All are Column predicates, so Catalyst pushes them as far down as the parse
allows and they run in generated code.  Null never passes a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.scalar import full_match


def only_hashtags(contents: DataFrame) -> DataFrame:
    """Content rows whose type is exactly ``hashtag``."""
    return contents.where(F.col("content_type") == "hashtag")


def only_urls(contents: DataFrame) -> DataFrame:
    """Content rows whose type is exactly ``url``."""
    return contents.where(F.col("content_type") == "url")


def only_english(tweets: DataFrame) -> DataFrame:
    """Tweets whose author's interface language is exactly ``en``
    (``EN``, ``en-gb`` and null are dropped; the tweet's own language is not read)."""
    return tweets.where(F.col("user_lang") == "en")


def only_geo(tweets: DataFrame) -> DataFrame:
    """Tweets with a place that has a non-null country code (an empty code passes)."""
    return tweets.where(F.col("country_code").isNotNull())


def regex_filter(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches the Java regex ``pattern`` as a whole."""
    return df.where(full_match(column, pattern))
