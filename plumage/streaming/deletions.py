"""Stored tweets and a search index that honour delete notices.

Both tables are partitioned by a bucket of the tweet id.  A micro-batch appends its
tweets, and one mark for every id that a delete notice names.  Buckets in which a mark meets a text are
then written anew without the text, in both tables.  So no file is left with a deleted text,
whichever of the tweet and its notice came first.  Marks stay, for tweets that are
delivered again.

An append that is repeated after a failure leaves equal rows, which readers and the
next rewrite of the bucket merge.  A rewrite first stages the new buckets in a table of its
own; after a failure in the midst of replacing them, the next run replaces them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from plumage.operators.parse import MESSAGE_KEY, parse_messages, string_of
from plumage.operators.search import postings
from plumage.sources.tables import message_source
from plumage.streaming.jobs import BatchHook, _run

BUCKETS = 64
TWEETS_DDL = ("tweet_id bigint, user_id bigint, text string, deleted boolean, kafka_partition int, msg_offset bigint, "
              "bucket int")
POSTINGS_DDL = "term string, tweet_id bigint, tf bigint, doc_len bigint, bucket int"
NOTICE = "delete struct<status struct<id bigint>>"


def bucket(tweet_id: str = "tweet_id") -> Column:
    return F.pmod(F.xxhash64(tweet_id), F.lit(BUCKETS)).cast("int")


def tweets_and_marks(messages: DataFrame) -> DataFrame:
    """Rows to store: valid tweets, and a mark without a text for each delete notice."""
    parsed = parse_messages(messages).where("reason IS NULL OR reason = 'not_a_tweet'")
    tweet = F.when(F.col("reason").isNull(), F.struct(
        F.col("tweet.id").alias("tweet_id"), F.col("tweet.user.id").alias("user_id"),
        string_of(F.col("tweet.text")).alias("text"), F.lit(False).alias("deleted")))
    notice = F.when(F.col("value").contains('"delete"'), F.from_json("value", NOTICE))["delete"]["status"]["id"]
    mark = F.when(notice.isNotNull(), F.struct(
        notice.alias("tweet_id"), F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("text"), F.lit(True).alias("deleted")))
    rows = F.filter(F.array(tweet, mark), lambda row: row.isNotNull())
    return parsed.select(*MESSAGE_KEY, F.inline(rows)).withColumn("bucket", bucket())


def table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows at ``path``; none before the first write."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def settled(rows: DataFrame) -> DataFrame:
    """One row per tweet id: a mark if there is any, else the first message's tweet."""
    first = Window.partitionBy("tweet_id").orderBy(F.desc("deleted"), *MESSAGE_KEY)
    return rows.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")


def index_rows(tweets: DataFrame) -> DataFrame:
    """Postings of the tweets' texts, in the tweets' buckets; every bucket keeps an entry without a term,
    so that it is replaced even when no text is left."""
    found = postings(tweets.where("text IS NOT NULL"), "bucket").select("term", "tweet_id", "tf", "doc_len", "bucket")
    empty = F.lit(None)
    return found.unionByName(tweets.select("bucket").distinct().select(
        empty.cast("string").alias("term"), *[empty.cast("bigint").alias(c) for c in ("tweet_id", "tf", "doc_len")], "bucket"))


def append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("bucket").parquet(path)


def replace_staged(spark: SparkSession, state_dir: str) -> None:
    """Put the staged buckets, if they are complete, in place of those of both tables."""
    ready = table(spark, f"{state_dir}/ready", "bucket int")
    if ready.isEmpty():
        return
    staged = table(spark, f"{state_dir}/staged", TWEETS_DDL)
    for rows, name in ((staged, "tweets"), (index_rows(staged), "postings")):
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{state_dir}/{name}"))
    for name, ddl in (("ready", "bucket int"), ("staged", TWEETS_DDL)):
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{state_dir}/{name}")


def purge(spark: SparkSession, state_dir: str, new: DataFrame) -> None:
    """Rewrite the buckets in which one of the ``new`` ids has unlike rows: a mark and a text, or two texts."""
    stored = table(spark, f"{state_dir}/tweets", TWEETS_DDL)
    changed = stored.join(new.select("bucket", "tweet_id").distinct(), ["bucket", "tweet_id"], "left_semi")
    versions = changed.groupBy("bucket", "tweet_id").agg(
        F.count_distinct(F.struct("deleted", "user_id", "text")).alias("versions"))
    touched = versions.where("versions > 1").select("bucket").distinct().collect()  # at most BUCKETS rows
    if touched:
        rows = settled(stored.where(F.col("bucket").isin([row.bucket for row in touched])))
        rows.write.mode("overwrite").parquet(f"{state_dir}/staged")
        spark.createDataFrame(touched, "bucket int").write.mode("overwrite").parquet(f"{state_dir}/ready")
        replace_staged(spark, state_dir)


def keep_tweets(
    spark: SparkSession,
    messages: str | DataFrame,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: BatchHook | None = None,
) -> None:
    """Store the tweets of the message stream and their postings, without deleted ones."""
    replace_staged(spark, state_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = tweets_and_marks(batch).persist()
        try:
            append(new, f"{state_dir}/tweets")
            append(index_rows(new), f"{state_dir}/postings")
            purge(spark, state_dir, new)
        finally:
            new.unpersist()
        if after_batch is not None:
            after_batch(batch_id)

    _run(message_source(spark, messages, max_files_per_trigger), f"{state_dir}/checkpoint", sink, "append", trigger,
         "keep_tweets")


def stored_tweets(spark: SparkSession, state_dir: str) -> DataFrame:
    """(tweet_id, user_id, text) of every tweet that no notice names."""
    return settled(table(spark, f"{state_dir}/tweets", TWEETS_DDL)).where("NOT deleted").select("tweet_id", "user_id", "text")


def stored_postings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The search index of the stored tweets, as in :mod:`plumage.operators.search`."""
    return table(spark, f"{state_dir}/postings", POSTINGS_DDL).where("term IS NOT NULL").drop("bucket").distinct()
