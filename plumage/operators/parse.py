"""From raw broker messages to typed tweets and their content rows.

A message is *valid* when its body is a JSON object with an integer ``id`` and
the declared fields (text, user, place, entities) have tweet JSON types.
Everything else is rejected with a reason instead of failing the job:

* ``malformed``: null, empty or blank body, broken or truncated JSON, a JSON
  value that is not an object, or a declared field of the wrong JSON type;
* ``not_a_tweet``: a well-formed object without a non-null ``id``, such as a
  delete or rate-limit notice.

The body is parsed exactly once per row.  The parse sits behind a generator
(``inline``) so that the optimizer cannot copy the ``from_json`` expression
into every filter that later reads one of its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumage.functions.scalar import follower_class
from plumage.schema import CORRUPT, JSON_OPTIONS, tweet_json_schema

MESSAGE_KEY = ["kafka_partition", "msg_offset"]

# Flattened columns of a valid tweet, in the order of the typed tweets table.
TWEET_COLUMNS = [
    "kafka_partition",
    "msg_offset",
    "tweet_id",
    "created_at",
    "text",
    "user_id",
    "screen_name",
    "user_lang",
    "followers_count",
    "country_code",
    "has_place",
    "hashtags",
    "urls",
]


def string_of(field: Column) -> Column:
    """A variant field as a string; a JSON null gives null."""
    return F.variant_get(field, "$", "string")


def _is_string(field: Column) -> Column:
    """Whether a variant field is a JSON string, null or missing."""
    return F.coalesce(F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(True))


def _has_string_types(t: Column) -> Column:
    """Whether the text and the string fields of user, place and entities were sent as strings."""
    user, entities = t["user"], t["entities"]
    single = [t["text"], user["screen_name"], user["lang"], t["place"]["country_code"]]
    fits = F.coalesce(F.forall(entities["hashtags"], lambda h: _is_string(h["text"])), F.lit(True))
    fits &= F.coalesce(F.forall(entities["urls"], lambda u: _is_string(u["url"]) & _is_string(u["expanded_url"])),
                       F.lit(True))
    fits &= F.coalesce(F.forall(entities["user_mentions"], lambda m: _is_string(m["screen_name"])), F.lit(True))
    for field in single:
        fits &= _is_string(field)
    return fits


def parse_messages(messages: DataFrame, schema: T.StructType = tweet_json_schema()) -> DataFrame:
    """Add the parsed body ``tweet`` and the rejection ``reason`` (null when valid).

    A body that closes the array around it and opens another one loses one of
    the two marks, which carry the body's own hash, so it can't write them itself.
    """
    mark = F.xxhash64("value")
    body = F.concat(F.lit('{"tweet":[{"id":'), mark, F.lit("},"), F.col("value"), F.lit(',{"id":'), mark, F.lit("}]}"))
    parsed = messages.select(
        "*", F.inline(F.array(F.struct(F.from_json(body, schema, JSON_OPTIONS).alias("_body")))))
    first, t, last = (F.get("_body.tweet", F.lit(i)) for i in range(3))
    whole = (F.size("_body.tweet") == 3) & (first["id"] == mark) & (last["id"] == mark)
    broken = F.col("_body")[CORRUPT].isNotNull() | ~F.coalesce(whole, F.lit(False))
    reason = (
        F.when(F.col("value").isNull() | broken | t.isNull() | ~_has_string_types(t), F.lit("malformed"))
        .when(t["id"].isNull(), F.lit("not_a_tweet"))
    )
    return parsed.withColumns({"tweet": t, "reason": reason}).drop("_body")


def hashtag_texts(t: Column) -> Column:
    """Non-null hashtag texts, order, case and repeats kept; empty when none."""
    return F.filter(_raw_hashtags(t), lambda x: x.isNotNull())


def _raw_hashtags(t: Column) -> Column:
    return F.transform(F.coalesce(t["entities"]["hashtags"], F.array()), lambda h: string_of(h["text"]))


def _url_texts(t: Column) -> Column:
    """``expanded_url``, else ``url``, for each link; both null is skipped."""
    urls = F.transform(
        F.coalesce(t["entities"]["urls"], F.array()),
        lambda u: F.coalesce(string_of(u["expanded_url"]), string_of(u["url"])),
    )
    return F.filter(urls, lambda x: x.isNotNull())


def flatten_tweets(parsed: DataFrame, *extra: str | Column) -> DataFrame:
    """Valid messages of a :func:`parse_messages` result, one typed row each.

    ``extra`` names further columns to keep (for example ``broker_ts``) or
    extra expressions over the ``tweet`` struct.
    """
    t = F.col("tweet")
    return parsed.where(F.col("reason").isNull()).select(
        "kafka_partition",
        "msg_offset",
        t["id"].alias("tweet_id"),
        string_of(t["created_at"]).alias("created_at"),
        string_of(t["text"]).alias("text"),
        t["user"]["id"].alias("user_id"),
        string_of(t["user"]["screen_name"]).alias("screen_name"),
        string_of(t["user"]["lang"]).alias("user_lang"),
        t["user"]["followers_count"].alias("followers_count"),
        string_of(t["place"]["country_code"]).alias("country_code"),
        t["place"].isNotNull().alias("has_place"),
        hashtag_texts(t).alias("hashtags"),
        _url_texts(t).alias("urls"),
        *extra,
    )


def raw_hashtag_texts() -> Column:
    """Every hashtag element's text, nulls included (for null-aware counters)."""
    return _raw_hashtags(F.col("tweet")).alias("raw_hashtags")


def counts_as_text() -> list[Column]:
    """Retweet and favourite counts as text, for queries that read them; null if not sent as numbers."""
    def number(name: str) -> Column:
        field = F.col("tweet")[name]
        return F.when(F.schema_of_variant(field).rlike("^(BIGINT|DOUBLE|DECIMAL)"), string_of(field)).alias(name)

    return [number("retweet_count"), number("favorite_count")]


def valid_tweets(messages: DataFrame, *extra: str | Column) -> DataFrame:
    """Typed rows of the valid tweet messages of a raw message DataFrame."""
    return flatten_tweets(parse_messages(messages), *extra)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not valid tweets, with the value and the reason."""
    return (
        parse_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("kafka_partition", "msg_offset", "value", "reason")
    )


def recovered_tweets(rejected: DataFrame) -> DataFrame:
    """Typed tweets of the rejected messages whose only fault is a follower count sent as text.

    The text must be a whole number of 32 bits, with an optional minus sign."""
    parsed = parse_messages(rejected.drop("reason"), tweet_json_schema(followers_count=T.VariantType()))
    sent = F.col("tweet.user.followers_count")
    digits = F.when((F.schema_of_variant(sent) == "STRING") & string_of(sent).rlike(r"\A-?[0-9]+\z"), string_of(sent))
    return (flatten_tweets(parsed, digits.try_cast("int").alias("repaired")).where("repaired IS NOT NULL")
            .withColumn("followers_count", F.col("repaired")).drop("repaired"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message (partition, offset).

    Rows landed twice under one (partition, offset) are identical copies, so
    every column derived from them is equal too.  On a batch this is a
    ``distinct`` over the already projected row: a hash aggregation with
    partial de-duplication before the shuffle and no sort (a keyed
    ``dropDuplicates`` would need ``first()`` over array columns, which Spark
    can only run as a sort aggregation).  On a stream it is exact, stateful
    de-duplication on the key, with the state in the state store.
    """
    if df.isStreaming:
        return df.dropDuplicates(MESSAGE_KEY)
    return df.distinct()


def with_follower_class(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("follower_class", follower_class("followers_count"))


def content_rows(tweets: DataFrame, *carry: str) -> DataFrame:
    """One row per hashtag or link of each tweet: (carry..., tweet_id,
    content_type, content_name).  A tweet with neither gives no row."""
    items = F.concat(
        F.transform("hashtags", lambda h: F.struct(F.lit("hashtag").alias("content_type"), h.alias("content_name"))),
        F.transform("urls", lambda u: F.struct(F.lit("url").alias("content_type"), u.alias("content_name"))),
    )
    return tweets.select(*carry, "tweet_id", F.inline(items))


def hashtag_url_rows(tweets: DataFrame) -> DataFrame:
    """Every hashtag of each tweet with every link of the same tweet: (tweet_id, hashtag, url).

    Both lists sit on the same row, so two explodes pair them without a join or shuffle."""
    return tweets.select("tweet_id", F.explode("hashtags").alias("hashtag"), "urls").select(
        "tweet_id", "hashtag", F.explode("urls").alias("url"))


def hashtag_rows(tweets: DataFrame, *carry: str) -> DataFrame:
    """One row per hashtag of each tweet: (carry..., content_name)."""
    return tweets.select(*carry, F.explode("hashtags").alias("content_name"))


def url_rows(tweets: DataFrame, *carry: str) -> DataFrame:
    """One row per link of each tweet: (carry..., url)."""
    return tweets.select(*carry, F.explode("urls").alias("url"))
