"""Laws that tie the jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dedupkit.functions.time import seconds_between
from dedupkit.operators import joins
from dedupkit.plans import accounts, actions, counters, devices


@pytest.fixture(scope="module")
def sf(tables_root):
    return os.path.join(tables_root, "sf0.01")


def bag(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


KEY = ["action_id", "received_ts", "batch_id"]


def test_clean_actions_is_idempotent(spark, sf):
    clean = actions.clean_actions(spark, sf)
    assert bag(actions.dedupe_actions(clean), KEY) == bag(clean, KEY)


def test_append_new_actions_completes_the_stored_table(spark, sf):
    fresh = actions.append_new_actions(spark, sf)
    feed = actions.actions(spark, sf)
    t = F.to_timestamp(F.lit(actions.INCREMENTAL_CUTOFF))
    stored = actions.dedupe_actions(feed.where(F.col("received_ts") < t))
    whole = stored.unionByName(fresh)
    assert bag(whole, KEY) == bag(actions.dedupe_actions(feed), KEY)
    again = joins.new_rows(feed.where(F.col("received_ts") >= t), whole, ["action_id"], actions.earliest_received())
    assert again.count() == 0


def test_redelivery_counts_explain_what_dedup_removes(spark, sf):
    counts = actions.redelivery_counts(spark, sf).agg(F.sum("copies"), F.count(F.lit(1))).first()
    feed = actions.actions(spark, sf)
    assert counts[0] - counts[1] == feed.count() - feed.select("action_id").distinct().count()


def test_compaction_laws(spark, sf):
    snapshot = accounts.compact_account_versions(spark, sf)
    assert bag(accounts.newest_versions(snapshot)) == bag(snapshot)
    survivors = accounts.flag_superseded_versions(spark, sf).where(~F.col("is_duplicate")).drop("is_duplicate", "survivor_change_id")
    assert bag(survivors) == bag(snapshot)
    rank1 = accounts.retain_recent_versions(spark, sf).where(F.col("rank") == 1).drop("rank")
    assert bag(rank1) == bag(snapshot)


def test_upsert_is_idempotent_and_split_free(spark, sf):
    base, feed = accounts.snapshot(spark, sf), accounts.versions(spark, sf)
    once = accounts.apply_feed(base, feed)
    twice = accounts.apply_feed(once.drop("source"), feed)
    assert bag(twice, ["account_id", "change_id"]) == bag(once, ["account_id", "change_id"])
    early, late = feed.where(F.col("change_id") % 2 == 0), feed.where(F.col("change_id") % 2 == 1)
    staged = accounts.apply_feed(accounts.apply_feed(base, early).drop("source"), late)
    assert bag(staged, ["account_id", "change_id"]) == bag(once, ["account_id", "change_id"])


def test_live_accounts_per_plan_sums_to_current_accounts(spark, sf):
    total = accounts.live_accounts_per_plan(spark, sf).agg(F.sum("accounts")).first()[0]
    assert total == accounts.current_accounts(spark, sf).count()


def test_people_never_exceed_accounts(spark, sf):
    assert accounts.distinct_people_per_site(spark, sf).where(F.col("people") > F.col("accounts")).count() == 0


def test_new_users_sum_to_distinct_users(spark, sf):
    total = actions.new_users_per_day(spark, sf).agg(F.sum("new_users")).first()[0]
    assert total == actions.actions(spark, sf).where(F.col("user_id").isNotNull()).select("user_id").distinct().count()


def test_bitmaps_equal_rollup_subtotals(spark, sf):
    rollup = actions.distinct_users_rollup(spark, sf).where(F.col("level") == 1)
    bitmaps = actions.exact_users_via_bitmaps(spark, sf)
    assert bag(bitmaps, ["site_id", "distinct_users"]) == bag(rollup, ["site_id", "distinct_users"])


def test_reinserted_hits_explain_the_merge_difference(spark, sf):
    extra = counters.reinserted_blocks(spark, sf).agg(F.sum("extra_hits")).first()[0] or 0
    all_hits = counters.merge_counter_blocks(spark, sf).agg(F.sum("hits")).first()[0]
    once_hits = counters.merge_counter_blocks_once(spark, sf).agg(F.sum("hits")).first()[0]
    assert all_hits - once_hits == extra


def test_quarantine_and_loadable_rows_cover_the_feed(spark, sf):
    feed = actions.actions(spark, sf)
    loadable = feed.join(actions.loadable_batches(spark, sf), "batch_id", "left_semi").select(*actions.ACTION_COLUMNS)
    quarantined = actions.unloadable_rows(spark, sf).drop("reason")
    assert loadable.count() + quarantined.count() == feed.count()
    assert bag(loadable.unionByName(quarantined), KEY) == bag(feed, KEY)


def test_status_durations_span_each_device(spark, sf):
    per_device = devices.device_status_durations(spark, sf).groupBy("device_id").agg(F.sum("seconds").alias("s"))
    reports = devices.unique_reports(devices.reports(spark, sf)).groupBy("device_id").agg(
        seconds_between(F.min("reported_ts"), F.max("reported_ts")).alias("span")
    )
    mismatched = per_device.join(reports, "device_id").where(F.abs(F.col("s") - F.col("span")) > 1e-6)
    assert mismatched.count() == 0


def test_status_changes_alternate(spark, sf):
    changes = devices.device_status_changes(spark, sf)
    assert changes.where(F.col("status").eqNullSafe(F.col("previous_status"))).count() == 0


def test_incremental_user_bitmaps_are_idempotent_and_exact(spark, sf):
    import tempfile

    store = tempfile.mkdtemp(prefix="bitmap-store-")
    feed = actions.actions(spark, sf)
    early = feed.where(F.col("event_ts") < F.to_timestamp(F.lit("2026-03-10T00:00:00Z")))
    first = actions.update_user_bitmaps(spark, early, store)
    codes_before = {r["user_id"]: r["user_code"] for r in spark.read.parquet(f"{store}/codes/token=*/attempt=*").collect()}
    actions.update_user_bitmaps(spark, feed, store)
    again = actions.update_user_bitmaps(spark, feed, store)
    codes_after = {r["user_id"]: r["user_code"] for r in spark.read.parquet(f"{store}/codes/token=*/attempt=*").collect()}
    assert all(codes_after[u] == c for u, c in codes_before.items())
    assert again.count() > first.count()
    exact = actions.distinct_users_rollup(spark, sf).where(F.col("level") == 1)
    assert bag(actions.users_from_stored_bitmaps(again), ["site_id", "distinct_users"]) == bag(exact, ["site_id", "distinct_users"])
