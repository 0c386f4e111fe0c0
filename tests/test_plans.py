"""Physical plan properties that matter at scale."""

from __future__ import annotations

import pytest
from compare import data_dir
from shelfwatch.operators.normalize import type_records
from shelfwatch.plans import jobs
from shelfwatch.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.normalize_listings_job, jobs.market_share_job, jobs.price_bands_job, jobs.upsert_prices_job,
    jobs.append_history_job, jobs.price_change_events_job, jobs.price_validity_intervals_job,
    jobs.keyword_month_price_stats_job, jobs.catalog_integrity_check_job,
], ids=lambda j: j.__name__)
def test_no_python_outside_extraction(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_extraction_runs_python_once_per_page(spark):
    plan = _plan(jobs.assemble_listings_job(spark, data_dir("sf0.001")))
    assert plan.count("MapInArrow") == 1


def test_typing_parses_each_text_once(spark):
    typed = type_records(read_table(spark, data_dir("sf0.001"), "raw_listings"), keep_raw=True)
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[01]\\d|2[0-3]") == 1 and plan.count("[^0-9]") == 1


def test_history_scans_are_pruned_and_filtered(spark):
    plan = _plan(jobs.price_change_events_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,SKU_ID:string,historical_price:int,created:timestamp_ntz>" in plan
    as_of = _plan(jobs.catalog_as_of_job(spark, data_dir("sf0.001"), as_of="2026-01-01 00:00:00"))
    assert "LessThanOrEqual(created" in as_of


def test_keyword_totals_are_not_a_window(spark):
    plan = _plan(jobs.market_share_job(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_price_tiles_are_broadcast(spark):
    plan = _plan(jobs.price_bands_job(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [jobs.price_bands_job, jobs.price_bands_by_keyword_job, jobs.keyword_month_price_stats_job])
def test_listings_are_read_once(spark, job):
    result = job(spark, data_dir("sf0.001"))
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Scan parquet") == 1
