"""How jobs deal out their work, so that busy items and long histories fit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotlens.operators import deals as D
from lotlens.operators.market import attach_item_state
from lotlens.operators.trading import rolling_percentile, valid_deals
from lotlens.schemas import DEALS, ITEMS

T0 = dt.datetime(2026, 11, 20, 12)


@pytest.fixture
def tables(spark):
    deals = [(i, f"u/{i % 8}", T0 + dt.timedelta(hours=i), 1, 5.0 + i, 1, "", None) for i in range(60)]
    items = [(f"u/{i}", f"item {i}", 9.0, float(i), T0) for i in range(8)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if items were many
    yield spark.createDataFrame(deals, DEALS), spark.createDataFrame(items, ITEMS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_percentile_shuffles_counts_once_by_hour_and_once_by_span(tables):
    rolled = rolling_percentile(valid_deals(tables[0]))
    assert plan(rolled).count("Exchange hashpartitioning") == 2
    rows = {(r.item_url, r.hour): (r.n_deals, r.p90) for r in rolled.collect()}
    assert len(rows) == 60
    # Hours 0, 8, 16 and 24 hold u/0's deals; the first is a whole day before the last.
    assert rows["u/0", T0 + dt.timedelta(hours=24)] == (3, 29.0)


@pytest.mark.parametrize("job", [attach_item_state, D.backfill_deal_names])
def test_deals_are_not_sorted_by_item(tables, job):
    joined = job(*tables)
    assert "ShuffledHashJoin" in plan(joined) and "Sort " not in plan(joined)
    assert joined.count() == 60


def test_repeats_are_not_searched_item_by_item(tables):
    flags = D.quarantine_flags(*tables, T0)
    assert "SortMergeJoin" not in plan(flags) and "hashpartitioning(item_url#" in plan(flags)
    window = plan(flags).split("Window [", 1)[1]
    assert window.split("hashpartitioning(", 1)[1].split(")")[0].count("#") == 3


def test_repeated_deals_are_not_sorted_before_they_are_dealt_out(tables):
    deals = tables[0].unionByName(tables[0].withColumn("id", F.col("id") + 100))
    kept = D.dedup_deals(deals)
    below = plan(kept).split("Exchange hashpartitioning", 1)[1]
    assert "Sort" not in below and "Limit" not in below
    assert sorted(r.id for r in kept.collect()) == list(range(60))
