"""The live service over several runs, and tweets that are deleted again."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from plumage.plans import counts as C
from plumage.plans import live
from plumage.session import fresh_dir
from plumage.streaming import deletions, service
from tests.compare import assert_same_rows


def tweet(number, text):
    return json.dumps({"id": number, "text": text, "user": {"id": number * 10}})


def notice(number):
    return json.dumps({"delete": {"status": {"id": number, "user_id": 1}}})


class Stop(Exception):
    pass


@pytest.mark.parametrize("fails_after", [None, 0, 1])
def test_deleted_texts_are_gone_from_every_file(spark, fails_after):
    # bodies made up for the test; each list lands as a file of its own
    files = [
        [tweet(1, "stays put"), tweet(2, "secretone"), notice(3), notice(99), tweet(6, None), "junk", None],
        [notice(2), tweet(3, "secrettwo"), tweet(4, "secretthree"), notice(4), notice(2), tweet(1, "stays put")],
        [tweet(2, "secretone"), tweet(5, "RT secretless"), tweet(1, "other wording"), notice("5"), '{"delete":{"status":{}}}'],
    ]
    landed, state = fresh_dir(spark, "landed"), fresh_dir(spark, "tweets")
    for n, bodies in enumerate(files):
        rows = [(n * 100 + i, 0, None, body) for i, body in enumerate(bodies)]
        spark.createDataFrame(rows, "msg_offset long, kafka_partition int, msg_key string, value string").withColumn(
            "broker_ts", F.current_timestamp()).coalesce(1).write.mode("append").parquet(landed)

    def stop(batch_id):
        if batch_id == fails_after:
            raise Stop

    if fails_after is not None:
        with pytest.raises(Exception):
            deletions.keep_tweets(spark, landed, state, max_files_per_trigger=1, after_batch=stop)
    deletions.keep_tweets(spark, landed, state, max_files_per_trigger=1)
    assert_same_rows(deletions.stored_tweets(spark, state),
                     [(1, 10, "stays put"), (5, 50, "RT secretless"), (6, 60, None)])
    assert_same_rows(deletions.stored_postings(spark, state).select("term", "tweet_id"),
                     [("stays", 1), ("put", 1), ("rt", 5), ("secretless", 5)])
    for name, column in (("tweets", "text"), ("staged", "text"), ("postings", "term")):
        left = spark.read.option("recursiveFileLookup", True).parquet(f"{state}/{name}")
        assert left.where(F.col(column).rlike("secret(one|two|three)")).isEmpty()


def test_interrupted_replacement_is_repeated(spark):
    state = fresh_dir(spark, "tweets")
    rows = spark.createDataFrame([(1, 10, "kept", False, 0, 0, 7), (2, None, None, True, 0, 1, 7)], deletions.TWEETS_DDL)
    rows.write.parquet(f"{state}/staged")
    deletions.replace_staged(spark, state)  # not complete yet
    assert deletions.stored_tweets(spark, state).isEmpty()
    spark.createDataFrame([(7,)], "bucket int").write.parquet(f"{state}/ready")
    deletions.replace_staged(spark, state)
    assert_same_rows(deletions.stored_tweets(spark, state), [(1, 10, "kept")])
