"""Physical-plan checks: filters and column pruning reach the scans, configuration is broadcast, Python stays out."""

from __future__ import annotations

import re

import pytest

from crawlkit.plans import crawl, fleet, monitoring, sites

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filters_are_pushed_to_the_scan(spark, sf01):
    plan = _plan(sites.wordpress_sites(spark, sf01))
    pushed = plan.split("PushedFilters: ")[1].split("], ReadSchema")[0]
    assert all(f in pushed for f in ("In(stage, [dom,urls])", "EqualTo(status,200)", "IsNotNull(body)"))
    assert "ReadSchema: struct<record_id:bigint,url:string,stage:string,status:int,body:string>" in plan
    plan = _plan(sites._api_responses(sites._crawl(spark, sf01).select("record_id", "stage", "status", "body")))
    pushed = plan.split("PushedFilters: ")[1].split("], ReadSchema")[0]
    assert "EqualTo(stage,wp_api)" in pushed and "EqualTo(status,200)" in pushed
    assert "ReadSchema: struct<record_id:bigint,stage:string,status:int,body:string>" in plan


def test_action_counts_never_read_curated_bodies(spark, sf01):
    plan = _plan(crawl.upsert_action_counts(spark, sf01))
    curated_scans = [line for line in plan.split("\n") if "curated_pages" in line and "ReadSchema" in line]
    assert curated_scans and all("body" not in line.split("ReadSchema")[1] for line in curated_scans)


def test_cluster_configuration_is_broadcast(spark, sf01):
    plan = _plan(fleet.stale_discovery_tags(spark, sf01))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [crawl.url_validation, crawl.crawl_dedup, crawl.fetch_status_by_host,
                                 monitoring.alarm_evaluation, fleet.cluster_verdict, fleet.lock_ids,
                                 sites.domain_filter, sites.wordpress_sites])
def test_jvm_only_jobs_have_no_python_stage(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_host_ranking_limits_groups_before_the_shuffle(spark, sf01):
    plan = _plan(sites.url_prioritization(spark, sf01))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [crawl.upsert_action_counts, crawl.crawl_dedup, crawl.content_duplicates,
                                 crawl.fetch_status_by_host, crawl.crawl_round_summary, crawl.approx_urls_per_host,
                                 sites.wordpress_sites, sites.wordpress_api_targets])
def test_page_bodies_are_never_shuffled(spark, sf01, job):
    df = job(spark, sf01)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    inputs = re.findall(r"\(\d+\) Exchange\nInput[^\n]*", text)
    assert inputs and not any(re.search(r"\bbody#", line) for line in inputs)
