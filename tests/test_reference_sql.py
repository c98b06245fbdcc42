"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from lotlens.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import TABLES

JOB_MODULES = ["market", "pages", "maintenance", "profile", "trading"]


def job(name):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"lotlens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = job(name)(spark, base)
    got = df.collect()
    want_cols, want_rows = duckdb_rows(reference_sql(name), base, TABLES)
    assert_same_rows(df.columns, [tuple(r) for r in got], want_cols, want_rows, f"{name}@{folder}")
