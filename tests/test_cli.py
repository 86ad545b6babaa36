"""The command line runs a job by name."""

from __future__ import annotations

import tempfile

import pytest

from almacen.__main__ import find_job, main


def test_report_writes_its_result(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='almacen-cli-')}/territory_year"
    assert main(["report", "sales_by_territory_year", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["territory_id", "year", "revenue"]


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
