"""Physical plans: pushed-down scans and no Python outside the decoder, the stemmer and the sketches."""

from __future__ import annotations

import os

import pytest

from tidewater.plans import github, news

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        github.repo_event_facets,
        github.daily_commit_counts,
        news.article_sentiment,
        news.clean_article_text,
    ],
)
def test_no_python_in_jvm_only_jobs(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_pushes_the_status_filter_and_prunes_columns(spark, data_dir):
    plan = plan_of(github.github_event_dedup(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in plan
    assert "ReadSchema: struct<page_id:bigint,fetched_at:timestamp,http_status:int,body:string>" in plan
