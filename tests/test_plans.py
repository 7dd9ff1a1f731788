"""Physical plan checks: one parse per row, pushdown, no Python in built-ins."""

from __future__ import annotations

import re

import pytest
from plumage.plans import counts, live, rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_body_is_parsed_once(spark, sf001):
    df = live.C.rank_global_top(counts.batch_counts(spark, sf001, counts.CLASS_HASHTAGS))
    assert plan_text(df).count("from_json") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(rows.geo_tweets(spark, sf001))
    assert "ReadSchema: struct<msg_offset:bigint,kafka_partition:int,value:string>" in text


def test_top_per_group_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(counts.top_hashtags_per_language(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_pairs_need_no_join(spark, sf001):
    text = plan_text(counts.hashtag_url_pairs(spark, sf001))
    assert "Join" not in text
