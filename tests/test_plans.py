"""Physical plans: one shuffle per survivor choice, pushdown, pruning, no Python in the hot path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dedupkit.operators import rows
from dedupkit.plans import accounts, actions, counters, devices, shared


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_survivor_choice_limits_before_the_shuffle(spark, sf):
    p = plan(shared.latest_event_per_user_type(spark, sf))
    assert p.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in p and "Partial" in p


def test_key_filter_reaches_the_scan(spark, sf):
    p = plan(actions.first_action_per_user(spark, sf).where(F.col("user_id") == 5))
    assert "EqualTo(user_id,5)" in p


def test_columns_are_pruned(spark, sf):
    p = plan(actions.first_action_per_user(spark, sf))
    read_schema = p[p.index("ReadSchema") :].split("\n")[0]
    assert "tags" not in read_schema and "device" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        shared.latest_event_per_user_type, shared.event_type_runs, shared.unique_documents_normalized,
        actions.drop_replayed_batches, actions.dedup_ratio_by_producer, actions.weekly_retention,
        accounts.current_accounts, accounts.snapshot_diff, accounts.account_change_log,
        devices.device_status_changes, devices.device_status_durations, counters.reinserted_blocks,
    ],
)
def test_no_python_evaluation(spark, sf, job):
    p = plan(job(spark, sf))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_hot_device_is_split_into_hourly_windows(spark, sf):
    p = plan(devices.device_status_changes(spark, sf))
    assert "__bucket" in p


def test_redelivery_shares_store_only_the_columns_they_need(spark, sf, monkeypatch):
    stored = []
    monkeypatch.setattr(rows, "checkpointed", lambda df: stored.append(df.columns) or df.checkpoint())
    actions.resent_rows_per_batch(spark, sf)
    assert [len(c) for c in stored] == [4]
