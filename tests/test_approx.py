"""Approximate jobs checked against exact counts, by their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from plumage.operators import sketches as K
from plumage.plans import approx
from plumage.plans.counts import HASHTAGS, batch_counts


def test_heavy_hitter_bounds(spark, sf001):
    exact = {r.content_name: r["count"] for r in batch_counts(spark, sf001, HASHTAGS).collect()}
    n = sum(exact.values())
    got = {r.content_name: r.est_count for r in approx.approx_top_hashtags(spark, sf001).collect()}
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert exact[name] >= 0.005 * n
        assert abs(est - exact[name]) <= 0.001 * n


def test_misra_gries_with_few_counters_stays_within_bound(spark):
    # A skewed made-up column: value i occurs i times, spread over 8 partitions.
    rows = [(f"v{i}",) for i in range(1, 60) for _ in range(i)]
    df = spark.createDataFrame(rows, "v string").repartition(8)
    n, k = len(rows), 10
    summary = {r.v: r.est_count for r in K.misra_gries(df, "v", k).collect()}
    assert summary.pop(None) == n
    for i in range(1, 60):
        est = summary.get(f"v{i}", 0)
        assert est <= i and i - est <= n / (k + 1)


def test_distinct_estimates(spark, sf001):
    from plumage.plans.common import tweets
    from plumage.operators.parse import hashtag_rows

    rows = hashtag_rows(tweets(spark, sf001, ["user_id", "hashtags"]), "user_id")
    exact = {r.content_name: r.n for r in rows.groupBy("content_name").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.content_name: r.est_authors for r in approx.approx_distinct_authors_per_hashtag(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items() if v > 0]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.30


def test_count_min_never_undercounts(spark, sf001):
    exact = {r.content_name: r["count"] for r in batch_counts(spark, sf001, HASHTAGS).collect()}
    n = sum(exact.values())
    rows = approx.approx_hashtag_count_lookup(spark, sf001).collect()
    within = 0
    for r in rows:
        if r.args is None:
            assert r.est_count is None
            continue
        true = exact.get(r.args, 0)
        assert r.est_count >= true
        within += r.est_count - true <= 0.001 * n
    assert within >= 0.99 * sum(r.args is not None for r in rows)
