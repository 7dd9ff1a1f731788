"""Streams split into several files: stream equals batch, also after a forced failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plumage.plans import counts as C
from plumage.session import fresh_dir
from plumage.streaming import jobs
from plumage.streaming.tables import CountTable
from tests.compare import assert_same_rows


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def split_messages(spark, sf001):
    """tweet_messages rewritten as four files, in broker order."""
    out = fresh_dir(spark, "split-messages")
    msgs = spark.read.parquet(f"{sf001}/tweet_messages.parquet")
    msgs.repartitionByRange(4, "broker_ts", "kafka_partition", "msg_offset").write.parquet(out)
    return out


def _fail_after_first(batch_id):
    if batch_id == 0:
        raise Stop("forced failure after the first committed batch")


def test_counts_survive_a_failure(spark, sf001, split_messages):
    state = fresh_dir(spark, "recovery-counts")
    with pytest.raises(Exception):
        jobs.maintain_counts(spark, split_messages, state, C.COUNTRY_HASHTAGS, ["string", "string"],
                             max_files_per_trigger=1, after_batch=_fail_after_first)
    partial = CountTable(spark, f"{state}/table", C.COUNTRY_HASHTAGS.keys, ["string", "string"])
    assert partial.committed_batch() == 0
    table = jobs.maintain_counts(spark, split_messages, state, C.COUNTRY_HASHTAGS, ["string", "string"],
                                 max_files_per_trigger=1)
    assert table.committed_batch() == 3
    expected = C.batch_counts(spark, sf001, C.COUNTRY_HASHTAGS).collect()
    assert_same_rows(table.snapshot(), expected)
    table.compact_counts()
    assert_same_rows(table.snapshot(), expected)


def test_ingest_writes_each_message_once_across_restarts(spark, sf001, split_messages):
    state = fresh_dir(spark, "recovery-ingest")
    with pytest.raises(Exception):
        jobs.ingest(spark, split_messages, state, max_files_per_trigger=1, after_batch=_fail_after_first)
    tweets, quarantine = jobs.ingest(spark, split_messages, state, max_files_per_trigger=1)
    from plumage.plans.rows import parse_tweets, rejected_tweets

    expected = parse_tweets(spark, sf001)
    got = tweets.read().select(*expected.columns)
    assert_same_rows(got, expected.collect())
    assert_same_rows(quarantine.read(), rejected_tweets(spark, sf001).collect())


def test_repaired_messages_move_from_the_quarantine_to_the_tweets_once(spark, split_messages):
    state = fresh_dir(spark, "recovery-repair")
    with pytest.raises(Exception):
        jobs.ingest(spark, split_messages, state, max_files_per_trigger=1, after_batch=_fail_after_first)
    for _ in range(2):  # first with one batch, then with all
        tweets, quarantine = (jobs.BatchTable(spark, f"{state}/{name}", ddl) for name, ddl in
                              (("tweets", jobs.TWEETS_DDL), ("quarantine", jobs.QUARANTINE_DDL)))
        typed, rejected = tweets.read().count(), quarantine.read().count()
        before = jobs.BatchTable(spark, f"{state}/recovered", jobs.TWEETS_DDL).read().count()
        for _ in range(2):
            repaired = jobs.recover(spark, state).read()
        moved = repaired.count() - before
        assert moved > 0 and (tweets.read().count(), quarantine.read().count()) == (typed + moved, rejected - moved)
        assert repaired.join(tweets.read(), ["kafka_partition", "msg_offset"], "left_anti").isEmpty()
        assert repaired.join(quarantine.read(), ["kafka_partition", "msg_offset"], "left_semi").isEmpty()
        jobs.ingest(spark, split_messages, state, max_files_per_trigger=1)


def test_jobs_take_a_streaming_dataframe(spark, sf001, split_messages):
    from plumage.sources.tables import stream_messages

    source = stream_messages(spark, split_messages, max_files_per_trigger=2)
    table = jobs.maintain_counts(spark, source, fresh_dir(spark, "df-source"), C.ACTORS, ["string"])
    assert_same_rows(table.snapshot(), C.batch_counts(spark, sf001, C.ACTORS).collect())


def test_empty_stream_reads_as_empty_tables(spark):
    from plumage.schema import MESSAGE_SCHEMA

    landed = fresh_dir(spark, "empty-landing")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(landed)
    tweets, quarantine = jobs.ingest(spark, landed, fresh_dir(spark, "empty-ingest"))
    assert tweets.read().count() == 0 and quarantine.read().count() == 0
    never = CountTable(spark, fresh_dir(spark, "never-written"), ["actor"], ["string"])
    assert never.snapshot().count() == 0 and never.snapshot().columns == ["actor", "count"]


def test_fanout_and_tap_over_several_micro_batches(spark, sf001, duck001, split_messages):
    from plumage.plans.live import STREAM_FANOUT_SQL, STREAM_TAP_SQL

    hashtags, urls = jobs.fanout(spark, split_messages, fresh_dir(spark, "fanout-split"), max_files_per_trigger=1)
    assert hashtags.committed_batch() == 3
    both = hashtags.read().select(F.lit("hashtag").alias("branch"), "tweet_id", "content_name").unionByName(
        urls.read().select(F.lit("url").alias("branch"), "tweet_id", "content_name"))
    assert_same_rows(both, duck001.sql(STREAM_FANOUT_SQL).fetchall())
    trace = jobs.tap(spark, split_messages, fresh_dir(spark, "tap-split"), label="tweets", max_files_per_trigger=1)
    assert_same_rows(trace.read().select("kafka_partition", "msg_offset", "value"), duck001.sql(STREAM_TAP_SQL).fetchall())
    per_batch = trace.read().groupBy("partition_count").count().collect()
    assert all(r.partition_count >= 1 for r in per_batch)


def test_streamed_requests_are_answered_like_a_table(spark, sf001, duck001):
    from plumage.operators.joins import lookup_counts
    from plumage.plans.live import COUNT_PER_ACTOR_SQL
    from plumage.streaming.requests import serve_requests

    landed = fresh_dir(spark, "requests-landing")
    spark.read.parquet(f"{sf001}/rpc_requests.parquet").repartition(3, "request_id").write.parquet(landed)
    counts = jobs.maintain_counts(spark, f"{sf001}/tweet_messages.parquet", fresh_dir(spark, "actors"),
                                  C.ACTORS, ["string"])

    def answer(batch):
        return lookup_counts(batch, ["args"], counts.snapshot(), ["actor"]).select("request_id", "args", "count")

    answers = serve_requests(spark, landed, "count_per_actor", fresh_dir(spark, "serve"), answer,
                             "request_id long, args string, count long", max_files_per_trigger=1)
    assert answers.committed_batch() == 2
    assert_same_rows(answers.read(), duck001.sql(COUNT_PER_ACTOR_SQL).fetchall())
