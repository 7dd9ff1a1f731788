"""The whole query service on one live state.

Two streaming queries keep the state: one holds all counts in Spark's own state
store, the other maintains the search index.  Both resume from their checkpoints, so
a later run reads only messages that have landed since.  Answers read the
counts straight from the state store.  Spark removes old versions of the state
by itself, so that the disk holds little more than the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.functions.scalar import follower_class
from plumage.operators import search as S
from plumage.operators.aggregates import constants_fanout, top_n, top_n_per_group
from plumage.operators.joins import lookup_counts
from plumage.schema import FOLLOWER_CLASSES
from plumage.sources.tables import message_source, request_stream
from plumage.streaming import jobs

RETAINED_BATCHES = 2  # versions of the state that Spark keeps, to restart from

#: What the service counts.
CLASS_HASHTAG, COUNTRY_HASHTAG, ACTOR = "class_hashtag", "country_hashtag", "actor"


def counted_names(tweets: DataFrame) -> DataFrame:
    """(kind, scope, name) of everything that the service counts in a tweet.

    Hashtags count per follower class for English-language users and per country for
    tweets with one; authors count under their screen name.
    """
    def hashtags(kind: str, scope, wanted):
        rows = F.transform("hashtags", lambda h: F.struct(F.lit(kind).alias("kind"), scope.alias("scope"), h.alias("name")))
        return F.when(wanted, rows).otherwise(F.array())

    author = F.array(F.struct(F.lit(ACTOR).alias("kind"), F.lit(None).cast("string").alias("scope"),
                              F.col("screen_name").alias("name")))
    return tweets.select(F.inline(F.concat(
        hashtags(CLASS_HASHTAG, follower_class("followers_count"), F.col("user_lang") == "en"),
        hashtags(COUNTRY_HASHTAG, F.col("country_code"), F.col("country_code").isNotNull()),
        F.when(F.col("screen_name").isNotNull(), author).otherwise(F.array()))))


def state_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keys and values that the streaming aggregation of a checkpoint holds after its last batch."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.head()["operatorId"]).load(checkpoint)
    return state.select("key.*", "value.*")


def update(
    spark: SparkSession,
    messages: str | DataFrame,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> int:
    """Bring the state up to date with the messages that landed since the last run.

    Returns how many messages the counts took in.
    """
    columns = ["user_lang", "followers_count", "country_code", "screen_name", "hashtags"]
    tweets = jobs.unique_messages(message_source(spark, messages, max_files_per_trigger), columns)
    counts = counted_names(tweets).groupBy("kind", "scope", "name").count()
    setting = "spark.sql.streaming.minBatchesToRetain"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(RETAINED_BATCHES))
    read = 0

    def consume(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("noop").mode("overwrite").save()  # the state itself is the result

    try:
        query = jobs._run(counts, f"{state_dir}/counts", consume, "update", trigger, "service", state_partitions)
        read = sum(progress.numInputRows for progress in query.recentProgress)
        jobs.maintain_index(spark, messages, f"{state_dir}/index", trigger, max_files_per_trigger,
                            state_partitions=state_partitions)
    finally:
        spark.conf.set(setting, before)
    return read


def answer(spark: SparkSession, requests: DataFrame, state_dir: str) -> DataFrame:
    """Answers to all requests from the current state, one row per found or asked name:
    (request_id, function_name, scope, rank, name, count).

    ============================  ====================  =============================
    function                      scope                 name and count
    ============================  ====================  =============================
    ``hashtag_count``             each follower class   the hashtag asked for
    ``count_per_actor``           null                  the screen name asked for
    ``top_hashtags``              follower class        the five highest counts
    ``location_hashtag_count``    country               the three highest of each
    ``search``                    keyword               ids of the ten best tweets
    ============================  ====================  =============================

    Counts are null for unknown names and for tweets.  Requests for other functions get no row.
    """
    counts = state_rows(spark, f"{state_dir}/counts")
    of = {kind: counts.where(F.col("kind") == kind).select("scope", "name", "count")
          for kind in (CLASS_HASHTAG, COUNTRY_HASHTAG, ACTOR)}
    no_scope, no_rank = F.lit(None).cast("string").alias("scope"), F.lit(None).cast("int").alias("rank")

    def rows(found: DataFrame, function: str, *columns) -> DataFrame:
        return found.select("request_id", F.lit(function).alias("function_name"), *columns)

    asked = constants_fanout(request_stream(requests, "hashtag_count"), "class", FOLLOWER_CLASSES)
    by_class = lookup_counts(asked, ["args", "class"], of[CLASS_HASHTAG], ["name", "scope"])
    by_actor = lookup_counts(request_stream(requests, "count_per_actor"), ["args"], of[ACTOR].drop("scope"), ["name"])
    answers = [
        rows(by_class, "hashtag_count", F.col("class").alias("scope"), no_rank, F.col("args").alias("name"), "count"),
        rows(by_actor, "count_per_actor", no_scope, no_rank, F.col("args").alias("name"), "count"),
    ]

    top = top_n(of[CLASS_HASHTAG], 5, "count", ["name", "scope"], rank="rank")
    per_country = top_n_per_group(of[COUNTRY_HASHTAG], ["scope"], 3, "count", ["name"], rank="rank")
    for function, ranking in (("top_hashtags", top), ("location_hashtag_count", per_country)):
        # The ranking is the same for every request of the function.
        same = ranking.withColumn("function_name", F.lit(function))
        wanted = requests.where(F.col("function_name") == function).select("request_id", "function_name")
        answers.append(rows(wanted.join(same, "function_name"), function, "scope", F.col("rank").cast("int"), "name", "count"))

    keywords = S.keywords(request_stream(requests, "search"))
    index = jobs.BatchTable(spark, f"{state_dir}/index/postings", jobs.POSTINGS_DDL).read()
    best = S.best_per_keyword(S.keyword_scores(keywords, index, 10), 10)
    best = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("keyword").orderBy(F.desc("score"), "tweet_id")))
    answers.append(rows(keywords.join(best, "keyword"), "search", F.col("keyword").alias("scope"), F.col("rank").cast("int"),
                        F.col("tweet_id").cast("string").alias("name"), F.lit(None).cast("bigint").alias("count")))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
