"""The command-line entry runs each job into the given folder."""

from __future__ import annotations

import os
import shutil

import pytest

from tierline import cli
from tierline.plans import warehouse
from tests.conftest import data_dir

# The folder each job leaves under --out, proving it wrote its result.
WRITES = {
    "warehouse-report": "customer_report",
    "report-cohorts": "cohorts/cohort_sizes",
    "retail-etl": "customer_order_report",
    "spend-analysis": "customer_spend_ranking",
    "segmentation": "method_pivot",
    "staff-enrichment": "staff_enriched",
    "feed-ingest": "quarantine",
    "feed-merge": "orders",
    "feed-stream": "days",
}


def test_every_job_is_listed():
    assert set(WRITES) == set(cli.JOBS)


@pytest.mark.parametrize("job", sorted(WRITES))
def test_job_writes_into_the_output_folder(spark, scratch_dir, job):
    data = data_dir("sf0.001")
    if job == "feed-stream":
        data = os.path.join(scratch_dir, "landing")
        os.makedirs(data)
        shutil.copy(os.path.join(data_dir("sf0.001"), "order_feed.parquet"), data)
    out = os.path.join(scratch_dir, "out")
    cli.main([job, "--data", data, "--out", out, "--show", "0"])
    assert os.path.isdir(os.path.join(out, WRITES[job]))


def test_cohorts_read_the_saved_report(spark, scratch_dir, monkeypatch):
    data = data_dir("sf0.001")
    cli.main(["warehouse-report", "--data", data, "--out", scratch_dir, "--show", "0"])
    monkeypatch.setattr(warehouse, "customer_report_job", lambda *_: 1 / 0)
    cli.main(["report-cohorts", "--data", data, "--out", os.path.join(scratch_dir, "out"), "--show", "0"])


def test_explain_prints_the_plan(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "out")
    cli.main(["staff-enrichment", "--data", data_dir("sf0.001"), "--out", out, "--show", "0", "--explain"])
    assert "Physical Plan" in capsys.readouterr().out
