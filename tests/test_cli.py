"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import os
import tempfile

import pytest

from subscription_warehouse.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_results(spark, sf001):
    assert {"net_revenue_by_plan", "refresh_warehouse", "linked_accounts"} <= set(available_jobs())
    assert "Warehouse" not in available_jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "marts")
    main(["net_revenue_by_plan", sf001, "--out", out, "--shuffle-partitions", "8"])
    written = spark.read.parquet(out)
    assert written.columns == ["plan", "total_net_revenue"] and written.count() > 0


def test_cli_rejects_unknown_jobs(sf001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf001])
