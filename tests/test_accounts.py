"""Account reports on small rows and on the tables with nulls and repeats.

The tweets are made up for the tests.
"""

import json

import duckdb
import pytest

from plumage.plans import accounts, counts, live, rows
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir


def test_chains_end_at_their_original_and_circles_nowhere(spark):
    chain = [(i, i - 1) for i in range(2, 40)]        # 39 -> 38 ... -> 1
    circle = [(101, 102), (102, 103), (103, 101), (104, 101), (105, 105)]
    found = accounts.originals(spark.createDataFrame(chain + circle + [(50, 1)], "tweet_id long, repeats_id long"))
    assert sorted(map(tuple, found.collect())) == [(i, 1, i - 1) for i in range(2, 40)] + [(50, 1, 1)]


def test_no_retweets_give_no_chains(spark):
    assert accounts.originals(spark.createDataFrame([], "tweet_id long, repeats_id long")).collect() == []


def test_an_old_state_that_returns_is_a_new_version(spark, tmp_path):
    names = ["a", "a", "b", "a", "a"]
    values = [(0, i, json.dumps({"id": i, "user": {"id": 1, "screen_name": n}}), f"2026-01-01 {i}:00:00")
              for i, n in enumerate(names)]
    landed = spark.createDataFrame(values, "kafka_partition int, msg_offset long, value string, broker_ts string")
    landed.withColumn("broker_ts", landed.broker_ts.cast("timestamp")).write.parquet(f"{tmp_path}/tweet_messages.parquet")
    found = accounts.author_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r.version, r.screen_name, r.tweets) for r in found] == [(1, "a", 2), (2, "b", 1), (3, "a", 2)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


CASES = [(accounts.author_history, accounts.AUTHOR_HISTORY_SQL), (accounts.top_mentions, accounts.TOP_MENTIONS_SQL),
         (accounts.retweet_chains, accounts.RETWEET_CHAINS_SQL), (live.recovered_from_quarantine, live.RECOVERED_SQL),
         (live.daily_hashtag_report, counts.DAILY_HASHTAG_REPORT_SQL), (rows.parse_tweets, rows.PARSE_TWEETS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, job, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir('odd')}/{t}.parquet'")
    assert_same_rows(job(spark, data_dir("odd")), con.sql(sql).fetchall())
