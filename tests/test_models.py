"""Learned models: held-out accuracy of the classifier and basic laws of the other two."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.plans import analysis


def test_classifier_beats_chance_on_held_out_articles(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    out = analysis.news_category_classifier(spark, root)
    rows = out.collect()
    assert rows, "the held-out split is empty"
    assert all(r.article_id[-1] in "0123" for r in rows)
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.6


def test_topic_mixtures_are_distributions(spark, data_dir):
    out = analysis.paper_topic_model(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert out
    for r in out:
        assert abs(sum(r.topic_mixture) - 1.0) < 1e-6
        assert r.topic_mixture[r.top_topic] == max(r.topic_mixture)


def test_anomaly_scores_flag_only_large_deviations(spark, data_dir):
    out = analysis.dns_anomaly_model(spark, os.path.join(data_dir, "sf0.01"))
    assert out.where(F.col("is_anomaly") != (F.col("score") > 3.0)).count() == 0
    assert out.where(F.col("score") < 0).count() == 0
    assert out.where(F.col("hour") < F.lit("2024-03-22").cast("timestamp")).count() == 0


def test_feed_freshness_counts_the_stored_rows(spark, data_dir):
    from tidewater.plans import feeds

    root = os.path.join(data_dir, "sf0.001")
    fresh = {(r.feed, r.day): r for r in feeds.feed_freshness(spark, root).collect()}
    volume = {(r.feed, r.day): r.records for r in feeds.feed_daily_volume(spark, root).collect() if r.feed != "dns"}
    assert {k: v.records for k, v in fresh.items()} == volume
    assert all(r.p50_delay_seconds <= r.p90_delay_seconds <= r.p99_delay_seconds for r in fresh.values())
