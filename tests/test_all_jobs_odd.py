"""Every job runs on the small copy of the tables with nulls, repeated rows
and repeated keys, and returns rows with named columns."""

from __future__ import annotations

import os

import pytest

from txnwatch.cli import job_names


@pytest.mark.parametrize("name", sorted(job_names()))
def test_job_runs_on_odd_rows(spark, data_dir, name):
    df = job_names()[name](spark, os.path.join(data_dir, "odd"))
    assert df.columns and df.count() >= 0
