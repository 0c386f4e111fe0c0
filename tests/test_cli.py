"""The command line that runs a named job."""

from __future__ import annotations

import os

from compare import data_dir

from shelfwatch.__main__ import job_names, main
from shelfwatch.session import fresh_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "market_share" in out and "load_catalog" in out and out == job_names()


def test_runs_and_writes_a_job(spark, capsys):
    assert main(["keyword_total_revenue", data_dir("sf0.001")]) == 0
    assert "TotalRevenue" in capsys.readouterr().out
    target = os.path.join(fresh_dir(spark, "cli"), "out")
    assert main(["count_listings", data_dir("sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
