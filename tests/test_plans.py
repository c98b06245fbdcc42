"""Plan checks: the jobs stay on the JVM (no row-at-a-time Python UDFs), and
Python inside tasks works on Arrow batches: the page parser and the
per-partition heavy-hitter summary."""

from __future__ import annotations

import inspect

import pytest

from lotlens.plans import market, pages, profile, trading

MODULES = [market, pages, profile, trading]
WRITING = {"render_report", "item_liquidity", "item_versions"}
PYTHON_ALLOWED = {"approx_top_traded_items"}


def jobs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params == ["spark", "base_dir"] and name not in WRITING:
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_no_python_udfs(spark, sf001, name, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED and fn.__module__ != pages.__name__:
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def test_percentile_scan_is_pruned_and_filtered(spark, sf001):
    plan = market.price_percentile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(deal_ts," in plan
    assert "row_color" not in plan and "enchant_level" not in plan
