"""Edge cases on small literal inputs.

The tweets below are made up for the tests; ids, names and texts are not real.
"""

from __future__ import annotations

import json
import math

import pytest

from plumage.functions import scalar as S
from plumage.operators import aggregates as A
from plumage.operators import filters as FL
from plumage.operators import parse as P
from plumage.operators.joins import assign_txids, batch_inner_join, lookup_counts


def tweet(i, **kw):
    body = {"id": i, "text": kw.pop("text", f"text {i}"), "user": kw.pop("user", {"screen_name": f"u{i}", "lang": "en"})}
    body.update(kw)
    return json.dumps(body)


def messages(spark, values):
    rows = [(p, o, v) for o, (p, v) in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset long, value string")


def test_rejection_reasons(spark):
    values = [
        (0, "{bad"), (0, ""), (0, "   "), (0, None), (0, "[1, 2]"), (0, '"text"'),
        (0, tweet(1, user={"followers_count": "12"})),
        (0, '{"delete": {"status": {"id": 1}}}'),
        (0, '{"limit": {"track": 3}}'),
        (0, tweet(9007199254740993)),
    ]
    parsed = P.parse_messages(messages(spark, values)).select("msg_offset", "reason").collect()
    reasons = {r.msg_offset: r.reason for r in parsed}
    assert [reasons[i] for i in range(7)] == ["malformed"] * 7
    assert reasons[7] == reasons[8] == "not_a_tweet"
    assert reasons[9] is None
    ids = P.valid_tweets(messages(spark, values)).select("tweet_id").collect()
    assert [r.tweet_id for r in ids] == [9007199254740993]


def test_only_whole_bodies_with_fitting_types_are_tweets(spark):
    # Deliberately broken bodies, made up for the test.
    values = [(0, v) for v in (
        '{"id":2} junk', '{"id":3}{"id":4}', '{"id":3},{"id":4}', '{"id":3}}', '{"id":5,"text":5}',
        '{"id":6,"place":{"country_code":7}}', '{"id":7,"entities":{"hashtags":[{"text":true}]}}',
        '{"id":8,"user":{"screen_name":{"a":1}}}', "null", '{"id":3}],"x":[{}', '{"id":3}],"tweet":[{"id":4}',
        '{"id":3}],"tweet":[{"id":0},{"id":4}', '{"id":11,"entities":{"user_mentions":"none"}}',
        '{"id":12,"entities":{"user_mentions":[5]}}')]
    good = [(0, ' {"id":9,"text":null,"place":null} '), (0, '{"id":10,"entities":{"hashtags":[{"text":null}]}}')]
    parsed = P.parse_messages(messages(spark, values + good)).orderBy("msg_offset").collect()
    assert [r.reason for r in parsed] == ["malformed"] * len(values) + [None, None]
    rows = P.valid_tweets(messages(spark, good)).select("tweet_id", "text", "has_place", "hashtags").collect()
    assert sorted(map(tuple, rows)) == [(9, None, False, []), (10, None, False, [])]


def test_fields_without_a_required_type_do_not_reject(spark):
    # Made-up tweet whose creation time was sent as a number.
    rows = P.valid_tweets(messages(spark, [(0, '{"id":1,"created_at":1772409719}')])).collect()
    assert [(r.tweet_id, r.created_at) for r in rows] == [(1, "1772409719")]


def test_counts_sent_as_text_are_no_numbers(spark):
    values = [(0, tweet(1, retweet_count="6", favorite_count=6)), (0, tweet(2, retweet_count=2.5, favorite_count=None))]
    rows = P.valid_tweets(messages(spark, values), *P.counts_as_text()).orderBy("tweet_id").collect()
    assert [(r.retweet_count, r.favorite_count) for r in rows] == [(None, "6"), ("2.5", None)]


def test_type_check_survives_column_pruning(spark):
    # Only hashtags are read, yet a followers_count string must still reject the tweet.
    values = [(0, tweet(1, user={"followers_count": "12"}, entities={"hashtags": [{"text": "x"}]}))]
    rows = P.hashtag_rows(P.valid_tweets(messages(spark, values)))
    assert rows.count() == 0


def test_content_rows(spark):
    values = [
        (0, tweet(1)),
        (0, tweet(2, entities={"hashtags": [{"text": "a"}, {"text": "a"}, {"text": "A"}, {"text": None}]})),
        (0, tweet(3, entities={"urls": [{"url": "u1", "expanded_url": None}, {"url": None, "expanded_url": None},
                                         {"url": "short", "expanded_url": "long"}]})),
    ]
    rows = P.content_rows(P.valid_tweets(messages(spark, values))).collect()
    got = sorted((r.tweet_id, r.content_type, r.content_name) for r in rows)
    assert got == [(2, "hashtag", "A"), (2, "hashtag", "a"), (2, "hashtag", "a"), (3, "url", "long"), (3, "url", "u1")]


def test_follower_class_limits(spark):
    counts = [None, -1, 99, 100, 9999, 10000, 99999, 100000, 2500000]
    df = spark.createDataFrame([(c,) for c in counts], "n int")
    got = [r.c for r in df.select(S.follower_class("n").alias("c")).collect()]
    assert got == ["< 100", "< 100", "< 100", "< 10K", "< 10K", "< 100K", "< 100K", ">= 100K", ">= 100K"]


def test_language_and_geo_filters(spark):
    df = spark.createDataFrame(
        [("en", None), ("EN", ""), ("en-gb", "US"), (None, None)], "user_lang string, country_code string")
    assert [r.user_lang for r in FL.only_english(df).collect()] == ["en"]
    assert sorted(r.country_code for r in FL.only_geo(df).collect()) == ["", "US"]


def test_full_match_is_anchored(spark):
    df = spark.createDataFrame([("ab",), ("abc",), ("ab\n",), (None,)], "s string")
    assert [r.s for r in FL.regex_filter(df, "s", "ab").collect()] == ["ab"]


def test_split_literal_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(" a  b ", " "), ("a.b", "."), ("", " ")], "s string, sep string")
    got = [r[0] for r in df.select(S.split_literal("s", " ")).collect()]
    assert got[0] == ["", "a", "", "b", ""]
    assert got[2] == [""]
    assert df.select(S.split_literal("s", ".")).collect()[1][0] == ["a", "b"]
    with pytest.raises(ValueError):
        S.split_literal("s", "")


def test_upper_and_default(spark):
    df = spark.createDataFrame([("straße", None), (None, ""), ("ıi", "US")], "s string, c string")
    rows = df.select(S.to_upper("s").alias("u"), S.with_default("c", "unknown").alias("d")).collect()
    assert [r.u for r in rows] == ["STRASSE", None, "II"]
    assert [r.d for r in rows] == ["unknown", "", "US"]


def test_ieee_division(spark):
    df = spark.createDataFrame([(7.0, 2.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (1.0, -0.0), (None, 1.0)], "a double, b double")
    got = [r.q for r in df.select(S.divide_as_double("a", "b").alias("q")).collect()]
    assert got[0] == 3.5 and got[1] == math.inf and got[2] == -math.inf
    assert math.isnan(got[3]) and got[4] == -math.inf and got[5] is None


def test_frequency_map_counts_nulls_apart(spark):
    df = spark.createDataFrame([("g", "a"), ("g", "a"), ("g", "b"), ("g", None)], "g string, v string")
    row = A.frequency_map(df, ["g"], "v").collect()[0]
    assert row.counts == {"a": 2, "b": 1} and row.null_count == 1


def test_rankings_break_ties_by_name(spark):
    df = spark.createDataFrame([("x", "b", 3), ("x", "a", 3), ("y", "c", 1)], "g string, content_name string, count long")
    top = A.top_n_per_group(df, ["g"], 1, "count", ["content_name"]).collect()
    assert sorted((r.g, r.content_name) for r in top) == [("x", "a"), ("y", "c")]
    ranked = A.top_n(df, 2, "count", ["content_name"], rank="rank").collect()
    assert [(r.content_name, r.rank) for r in ranked] == [("a", 1), ("b", 2)]


def test_constants_fanout(spark):
    df = spark.createDataFrame([(1,), (2,)], "r int")
    assert A.constants_fanout(df, "k", ["a", "b", "c", "d"]).count() == 8
    assert A.constants_fanout(df, "k", []).count() == 0


def test_lookup_keeps_unknown_and_null_keys(spark):
    counts = spark.createDataFrame([("a_b", "c", 1), ("a", "b_c", 2)], "x string, y string, count long")
    req = spark.createDataFrame([(1, "a_b", "c"), (2, "a", "b_c"), (3, "zz", "c"), (4, None, "c")],
                                "request_id int, p string, q string")
    got = {r.request_id: r["count"] for r in lookup_counts(req, ["p", "q"], counts, ["x", "y"]).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: None}


def test_batch_join_matches_only_within_a_batch(spark):
    left = spark.createDataFrame([(1, 10, "h"), (2, 10, "h2")], "txid long, tweet_id long, hashtag string")
    right = spark.createDataFrame([(1, 10, "u"), (3, 10, "u3")], "txid long, tweet_id long, url string")
    got = batch_inner_join(left, right, ["tweet_id"]).collect()
    assert [(r.txid, r.hashtag, r.url) for r in got] == [(1, "h", "u")]


def test_assign_txids_range_join(spark):
    msgs = spark.createDataFrame([(0, o) for o in range(0, 10000, 7)] + [(1, 5)], "kafka_partition int, msg_offset long")
    slices = spark.createDataFrame(
        [(1, 0, 0, 4100, 1), (2, 0, 4100, 9000, 1), (2, 0, 4100, 9000, 2), (3, 1, 0, 0, 1)],
        "txid long, kafka_partition int, start_offset long, next_offset long, attempt int")
    got = assign_txids(msgs, slices).groupBy("txid").count().collect()
    expected = {1: len(range(0, 4100, 7)), 2: len([o for o in range(0, 10000, 7) if 4100 <= o < 9000])}
    assert {r.txid: r["count"] for r in got} == expected


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from plumage.__main__ import main

    out = str(tmp_path / "top")
    main(["counts.true_global_top_hashtags", sf001, out])
    assert spark.read.parquet(out).count() == 20
