"""Jobs over the at-least-once user action feed (``user_actions``).

The feed repeats action ids across delivery batches, repeats rows inside a
batch, replays whole batches under new ids and carries dirty action names.
Each job states which copy of an action it keeps:

* the *earliest-received copy* of an action id (smallest ``received_ts``,
  then ``batch_id``) is the canonical row: redeliveries arrive later;
* action names compare after trimming white space and lower-casing.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``user_actions.parquet`` (and ``sites``/``delivery_batches`` where used).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.functions.text import ACTION_TYPES, normalized_token, url_page
from dedupkit.functions.time import seconds_between, utc_date, utc_hour_start, week_start
from dedupkit.operators import aggregates as agg
from dedupkit.operators import batches, joins, rows, sets
from dedupkit.plans.common import write_result
from dedupkit.session import new_run_dir
from dedupkit.sources import loads
from dedupkit.sources.batches import append_batches, append_once, read_committed
from dedupkit.sources.tables import USER_ACTIONS_DDL, table

ACTION_COLUMNS = [
    "action_id", "batch_id", "user_id", "site_id", "action", "page_url",
    "event_ts", "received_ts", "amount", "currency", "tags", "device",
]
# Columns that describe what happened; batch_id and received_ts only describe a delivery.
CONTENT_COLUMNS = [c for c in ACTION_COLUMNS if c not in ("batch_id", "received_ts")]

# The cutoff that splits the feed into a stored part and an incoming part.
INCREMENTAL_CUTOFF = "2026-03-20T00:00:00Z"


def earliest_received() -> list[F.Column]:
    """The canonical copy of an action id: smallest received_ts, then batch_id."""
    return [F.col("received_ts").asc(), F.col("batch_id").asc()]


def earliest_event() -> list[F.Column]:
    """Earliest event time, then lowest action id, then the earliest-received copy."""
    return [F.col("event_ts").asc(), F.col("action_id").asc(), F.col("received_ts").asc(), F.col("batch_id").asc()]


def latest_event() -> list[F.Column]:
    """Latest event time, then highest action id, then the earliest-received copy."""
    return [F.col("event_ts").desc(), F.col("action_id").desc(), F.col("received_ts").asc(), F.col("batch_id").asc()]


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw action feed, read with its declared schema."""
    return table(spark, data_dir, "user_actions")


def known_users(df: DataFrame) -> DataFrame:
    """Rows of signed-in users (anonymous actions have a NULL user_id)."""
    return df.where(F.col("user_id").isNotNull())


# ---------------------------------------------------------------- one row per action id


def dedupe_actions(df: DataFrame) -> DataFrame:
    """One row per action id: its earliest-received copy, all columns unchanged."""
    return rows.keep_top(df, ["action_id"], earliest_received())


def clean_actions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated action table and return it as stored."""
    return write_result(dedupe_actions(actions(spark, data_dir)), "clean_actions", out)


def append_new_actions(spark: SparkSession, data_dir: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Incremental load: new action ids received since ``cutoff``, appended to the stored table.

    The stored table is the deduplicated table of rows received before the
    cutoff. The new rows are written first, then appended to the stored
    table, and the written new rows are returned, so the answer does not
    change when the stored table grows.
    """
    feed = actions(spark, data_dir)
    t = F.to_timestamp(F.lit(cutoff))
    stored_path = new_run_dir(spark, "stored_actions")
    stored = write_result(dedupe_actions(feed.where(F.col("received_ts") < t)), "stored_actions", stored_path)
    incoming = feed.where(F.col("received_ts") >= t)
    fresh = write_result(joins.new_rows(incoming, stored, ["action_id"], earliest_received()), "new_actions")
    fresh.write.mode("append").parquet(stored_path)
    return fresh


def load_actions(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Load the feed into the table at ``path``, one arrival day after the other, and return the load log.

    Days loaded before are skipped, so running it again only adds what is new.
    """
    feed = actions(spark, data_dir)
    days = [r["day"] for r in feed.select(utc_date("received_ts").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        begin, end = (F.timestamp_micros(F.lit(int((start + dt.timedelta(days=d)).timestamp()) * 1_000_000)) for d in (0, 1))
        loads.load_new(feed.where((F.col("received_ts") >= begin) & (F.col("received_ts") < end)), path, day.isoformat(), ["action_id"], earliest_received())
    return loads.load_log(spark, path).select(
        F.to_date("load").alias("load_day"), "received_rows", F.col("new_keys").alias("new_actions"), F.col("known_keys").alias("known_actions")
    )


def load_actions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new deduplicated action table day by day and return its load log."""
    return load_actions(spark, data_dir, new_run_dir(spark, "loaded_actions"))


# ---------------------------------------------------------------- repeated rows


def distinct_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct row of the feed once, over all twelve columns."""
    return rows.distinct_rows(actions(spark, data_dir))


def identical_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once with every column equal, with their count."""
    return agg.duplicate_groups(actions(spark, data_dir), ACTION_COLUMNS, "copies")


def redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action ids received more than once: copies, batches and arrival span."""
    return (
        actions(spark, data_dir)
        .groupBy("action_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action ids whose copies disagree in content: a sign of reused ids.

    Two-level aggregate: copies are first counted per (action id, content),
    so the second level sees one row per variant.
    """
    variants = actions(spark, data_dir).groupBy(*CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("action_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("user_id").alias("users"),
        )
        .where(F.col("variants") > 1)
    )


def drop_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every delivery batch that does not replay a batch with a smaller id."""
    return batches.drop_replayed_batches(actions(spark, data_dir), "batch_id", CONTENT_COLUMNS)


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: batches whose content equals an earlier batch, with that original."""
    return batches.replayed_batches(actions(spark, data_dir), "batch_id", CONTENT_COLUMNS)


# ---------------------------------------------------------------- survivors per user


def latest_action_per_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest action of each (normalized) action type."""
    df = actions(spark, data_dir).withColumn("action", normalized_token("action"))
    return rows.keep_top(df, ["user_id", "action"], latest_event()).select(*ACTION_COLUMNS)


def first_action_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """First recorded action of every known user: when, where and what."""
    first = rows.keep_top(known_users(actions(spark, data_dir)), ["user_id"], earliest_event())
    return first.select("user_id", "action_id", "site_id", "action", "page_url", "event_ts")


def last_actions_per_user(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most recent distinct actions of every known user, copies counted once."""
    one_per_action = rows.keep_top(known_users(actions(spark, data_dir)), ["user_id", "action_id"], earliest_received())
    ranked = rows.keep_top(one_per_action, ["user_id"], [F.col("event_ts").desc(), F.col("action_id").desc()], n, rank_col="rank")
    return ranked.select("user_id", F.col("rank").cast("int"), "action_id", "action", "site_id", "event_ts")


def actions_once_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first action per user, action type and UTC hour, for throttled counting."""
    df = (
        actions(spark, data_dir)
        .withColumn("action", normalized_token("action"))
        .withColumn("hour_start", utc_hour_start("event_ts"))
    )
    first = rows.keep_top(df, ["user_id", "action", "hour_start"], earliest_event())
    return first.select("user_id", "action", "hour_start", "action_id", "event_ts", "site_id")


def actions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct action types of every known user."""
    df = known_users(actions(spark, data_dir)).select("user_id", normalized_token("action").alias("action"))
    lists = agg.distinct_values(df, ["user_id"], "action", "actions")
    return lists.withColumn("n_actions", F.size("actions").cast("int"))


# ---------------------------------------------------------------- set operations


def _pairs_with(df: DataFrame, action: str) -> DataFrame:
    return df.where(normalized_token("action") == action).select("user_id", "site_id")


def _cart_and_purchase(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = known_users(actions(spark, data_dir)).select("user_id", "site_id", "action")
    return _pairs_with(df, "add_to_cart"), _pairs_with(df, "purchase")


def cart_or_purchase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, site) pairs with a cart addition or a purchase, each once."""
    carts, buys = _cart_and_purchase(spark, data_dir)
    return sets.union_distinct(carts, buys)


def carted_and_purchased_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, site) pairs with both a cart addition and a purchase."""
    carts, buys = _cart_and_purchase(spark, data_dir)
    return sets.common_rows(carts, buys)


def abandoned_cart_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, site) pairs with a cart addition and no purchase at all."""
    carts, buys = _cart_and_purchase(spark, data_dir)
    return sets.rows_only_in(carts, buys)


# ---------------------------------------------------------------- distinct counting


def distinct_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per site and UTC day, with per-site subtotals and a total."""
    df = actions(spark, data_dir).select("site_id", utc_date("event_ts").alias("day"), "user_id")
    out = agg.distinct_count(df, ["site_id", "day"], ["user_id"], rollup=True, count_col="distinct_users")
    return out.select("level", "site_id", "day", "distinct_users")


def approx_distinct_users_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per site (HyperLogLog++, 2% relative error)."""
    return agg.approx_distinct_count(actions(spark, data_dir), ["site_id"], "user_id", 0.02, "estimated_users")


def site_users_from_daily_sketches(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store an HLL sketch of users per site and day, then merge stored sketches per site."""
    df = actions(spark, data_dir).select("site_id", utc_date("event_ts").alias("day"), "user_id")
    stored = write_result(agg.distinct_sketch(df, ["site_id", "day"], "user_id", lg_k=14), "daily_user_sketches", out)
    return agg.merge_sketches(stored, ["site_id"], estimate_col="estimated_users")


def exact_users_via_bitmaps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store exact user bitmaps per site and day, then merge stored bitmaps per site.

    User ids are sparse, so they are first given dense codes through a stored
    dictionary; the bitmaps hold codes. Merging reads only the stored bitmaps.
    """
    pairs = actions(spark, data_dir).select("site_id", utc_date("event_ts").alias("day"), "user_id").distinct()
    codes = write_result(agg.dense_codes(pairs, "user_id", "user_code"), "user_codes")
    coded = pairs.join(codes, "user_id", "left")
    stored = write_result(agg.distinct_bitmap(coded, ["site_id", "day"], "user_code"), "daily_user_bitmaps", out)
    return agg.merge_bitmaps(stored, ["site_id"], count_col="distinct_users")


def top_pages_by_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per site, the ``n`` pages (URL before '?') reached by the most distinct users."""
    df = actions(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("page_url").isNotNull())
    visits = df.select("site_id", url_page("page_url").alias("page"), "user_id").distinct()
    counts = visits.groupBy("site_id", "page").agg(F.count(F.lit(1)).alias("distinct_users"))
    ranked = rows.keep_top(counts, ["site_id"], [F.col("distinct_users").desc(), F.col("page").asc()], n, rank_col="rank")
    return ranked.select("site_id", F.col("rank").cast("int"), "page", "distinct_users")


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users first seen on each UTC day, by their earliest event on any site."""
    firsts = known_users(actions(spark, data_dir)).groupBy("user_id").agg(F.min("event_ts").alias("first_ts"))
    return firsts.groupBy(utc_date("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and week, active users and how many came back the next week."""
    active = (
        known_users(actions(spark, data_dir))
        .select("site_id", week_start(utc_date("event_ts")).alias("week_start"), "user_id")
        .distinct()
    )
    later = active.select("site_id", F.date_sub("week_start", 7).alias("week_start"), "user_id", F.lit(1).alias("back"))
    joined = active.join(later, ["site_id", "week_start", "user_id"], "left")
    return joined.groupBy("site_id", "week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count("back").alias("retained_users"),
    )


# ---------------------------------------------------------------- revenue and lateness


def purchase_revenue(canonical: DataFrame) -> DataFrame:
    """Purchases and exact revenue per site, UTC day and currency of canonical copies."""
    buys = canonical.where(normalized_token("action") == "purchase")
    return buys.groupBy("site_id", utc_date("event_ts").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue"),
    )


def purchase_revenue_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per site, day and currency, each action id counted once."""
    return purchase_revenue(dedupe_actions(actions(spark, data_dir)))


def lateness_bucket(seconds: F.Column) -> F.Column:
    """The lateness class of an arrival delay in seconds."""
    return (
        F.when(seconds < 0, "early")
        .when(seconds < 60, "under_1m")
        .when(seconds < 3600, "under_1h")
        .when(seconds < 86400, "under_1d")
        .otherwise("over_1d")
    )


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of arrival lateness per site over distinct actions."""
    first = rows.keep_top(actions(spark, data_dir), ["site_id", "action_id"], earliest_received())
    late = first.select("site_id", seconds_between("event_ts", "received_ts").alias("lateness"))
    return late.groupBy("site_id", lateness_bucket(F.col("lateness")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.max("lateness").alias("max_lateness_s"),
    )


# ---------------------------------------------------------------- delivery checks


def batch_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer of the highest attempt of every batch id in the delivery log."""
    log = table(spark, data_dir, "delivery_batches")
    return rows.keep_top(log, ["batch_id"], [F.col("attempt").desc()]).select("batch_id", "producer")


def dedup_ratio_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer and arrival day: rows, distinct action ids and the redundant share.

    Rows are first reduced to (batch, day, action id) with a count, then the
    one-row-per-batch producer table is joined (broadcast when small).
    """
    per_action = (
        actions(spark, data_dir)
        .groupBy("batch_id", utc_date("received_ts").alias("day"), "action_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    producers = batch_producers(spark, data_dir)
    joined = per_action.join(producers, "batch_id", "left")
    out = joined.groupBy("producer", "day").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("action_id").alias("distinct_actions"),
    )
    return out.withColumn("duplicate_share", 1 - F.col("distinct_actions") / F.col("row_count"))


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch id of the delivery log: whether any attempt committed, whether one is open."""
    log = table(spark, data_dir, "delivery_batches")
    return log.groupBy("batch_id").agg(
        F.max((F.col("status") == "committed").cast("int")).cast("boolean").alias("committed"),
        F.max((F.col("status") == "open").cast("int")).cast("boolean").alias("open"),
    )


def loadable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ids with at least one committed attempt."""
    return batch_status(spark, data_dir).where("committed").select("batch_id")


def validate_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed batches whose received row count differs from the declared count."""
    log = table(spark, data_dir, "delivery_batches").where(F.col("status") == "committed")
    last = rows.keep_top(log, ["batch_id"], [F.col("attempt").desc()]).select("batch_id", "attempt", "declared_rows")
    counts = actions(spark, data_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    joined = last.join(counts, "batch_id", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    return joined.where(F.col("declared_rows").isNull() | (F.col("declared_rows") != F.col("row_count"))).select(
        "batch_id",
        "attempt",
        "declared_rows",
        "row_count",
        F.when(F.col("declared_rows").isNull(), "undeclared").otherwise("mismatch").alias("issue"),
    )


def unloadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose batch has no committed attempt, with the reason."""
    status = batch_status(spark, data_dir)
    joined = actions(spark, data_dir).join(status, "batch_id", "left")
    reason = F.when(F.col("committed").isNull(), "unknown_batch").when(F.col("open"), "open").otherwise("aborted")
    return joined.where(~F.coalesce(F.col("committed"), F.lit(False))).select(*ACTION_COLUMNS, reason.alias("reason"))


def quarantine_unloadable_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Set aside, in their own table, rows whose batch cannot be loaded."""
    return write_result(unloadable_rows(spark, data_dir), "quarantined_actions", out)


def failed_check(known_site: F.Column) -> F.Column:
    """The first check that a row of the feed fails, NULL if none."""
    return (
        F.when(~known_site, "unknown_site")
        .when(~normalized_token("action").isin(*ACTION_TYPES), "unknown_action")
        .when(F.col("amount") < 0, "negative_amount")
    )


def failing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing the site, action-name or amount checks, with the first failed check."""
    sites = table(spark, data_dir, "sites").select("site_id", F.lit(True).alias("known_site"))
    joined = actions(spark, data_dir).join(sites, "site_id", "left")
    return joined.withColumn("reason", failed_check(F.col("known_site").isNotNull())).where(F.col("reason").isNotNull()).select(*ACTION_COLUMNS, "reason")


def validate_actions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write failing rows to a quarantine table and return it."""
    return write_result(failing_actions(spark, data_dir), "invalid_actions", out)


def row_checksum() -> F.Column:
    """The CRC-32 of a row's content as the producers of manifests compute it."""
    fields = ["action_id", "user_id", "site_id", "action", F.unix_micros("event_ts"), F.col("amount").cast("decimal(12,2)"), "currency", "page_url"]
    return F.crc32(F.concat_ws("|", *(F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit("")) for f in fields)))


def reconcile_batch_contents(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Compare every batch with its producer's manifest, and set aside the rows of batches that differ.

    Checksums are added up, so the order of rows does not matter. The rows of
    batches with lost, added or altered rows go to ``quarantine`` (a fresh
    folder by default), each with its batch's result as ``reason``.
    """
    feed = actions(spark, data_dir)
    received = feed.groupBy("batch_id").agg(F.count("*").alias("received_rows"), F.sum(row_checksum()).alias("received_crc"))
    manifests = rows.keep_top(table(spark, data_dir, "batch_manifests"), ["batch_id"], [F.col("issued_ts").desc(), F.col("manifest_id").desc()])
    both = received.join(manifests.select("batch_id", "manifest_id", "sent_rows", F.col("crc_total").alias("sent_crc")), "batch_id", "full")
    result = (
        F.when(F.col("manifest_id").isNull(), "no_manifest").when(F.col("received_rows").isNull(), "not_received")
        .when(F.col("received_rows") != F.col("sent_rows"), "rows_differ").when(F.col("sent_crc").isNull(), "unchecked")
        .when(F.col("received_crc") != F.col("sent_crc"), "content_differs").otherwise("ok")
    )
    count = F.coalesce("received_rows", F.lit(0).cast("bigint")).alias("received_rows")
    checked = write_result(both.select("batch_id", "sent_rows", count, "sent_crc", "received_crc", result.alias("result")), "reconciled_batches")
    differing = checked.where(F.col("result").isin("rows_differ", "content_differs")).select("batch_id", F.col("result").alias("reason"))
    write_result(feed.join(differing, "batch_id").select(*ACTION_COLUMNS, "reason"), "differing_batches", quarantine)
    return checked


def site_daily_report(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write the daily figures of each site, in days of its own time zone, from valid rows of committed batches.

    Rows that do not count go to ``quarantine`` (a fresh folder by default), each with the reason.
    """
    sites = table(spark, data_dir, "sites").select("site_id", "domain", "tz")
    checked = (
        actions(spark, data_dir).join(loadable_batches(spark, data_dir).withColumn("committed", F.lit(True)), "batch_id", "left").join(sites, "site_id", "left")
        .withColumn("reason", F.when(F.col("committed").isNull(), "uncommitted_batch").otherwise(failed_check(F.col("tz").isNotNull())))
    )
    write_result(checked.where(F.col("reason").isNotNull()).select(*ACTION_COLUMNS, "reason"), "rejected_actions", quarantine)
    # Shifted by the zone's offset at that instant, the UTC date is the local one.
    day = utc_date(F.from_utc_timestamp("event_ts", F.col("tz"))).alias("day")
    bought = normalized_token("action") == "purchase"
    counted = checked.where(F.col("reason").isNull()).select("site_id", day, "domain", "action_id", "user_id", bought.alias("bought")).distinct()
    report = counted.groupBy("site_id", "day", "domain").agg(
        F.count_distinct("action_id").alias("actions"), F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("bought"), F.col("action_id"))).alias("purchases"), F.count_distinct(F.when(F.col("bought"), F.col("user_id"))).alias("buyers"),
    )
    return write_result(report, "site_daily_report", out)


# ---------------------------------------------------------------- exactly-once loads


def ingest_committed_batches(spark: SparkSession, data_dir: str, table_path: str) -> list[str]:
    """Load every batch with a committed attempt into a batch table, once.

    One directory per batch token with a completion marker; tokens already
    complete are skipped and tokens left incomplete by a crash are written
    again. Returns the tokens written by this run.
    """
    rows_to_load = actions(spark, data_dir).join(loadable_batches(spark, data_dir), "batch_id", "left_semi")
    return append_batches(rows_to_load.select(*ACTION_COLUMNS), table_path, "batch_id")


def read_action_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the complete batch tokens of a batch table, with the declared schema."""
    return read_committed(spark, table_path, USER_ACTIONS_DDL)


# ---------------------------------------------------------------- redelivery audit


def flag_redeliveries(df: DataFrame) -> DataFrame:
    """Mark the rows of ``df`` that are not the canonical copy of their action id, and name that copy's batch."""
    return rows.flag_duplicates(df, ["action_id"], earliest_received(), "batch_id", "is_redelivery", "canonical_batch_id")


def flag_redelivered_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row, flagged when it is not the canonical copy of its action id.

    ``is_redelivery`` is false for exactly one row per action id, its
    earliest-received copy; ``canonical_batch_id`` is that copy's batch. The
    rows with false equal ``clean_actions``.
    """
    return flag_redeliveries(actions(spark, data_dir))


def resent_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, rows that repeat an action delivered earlier, and their share."""
    flagged = flag_redeliveries(actions(spark, data_dir).select("action_id", "batch_id", "received_ts"))
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("is_redelivery").cast("long")).alias("resent_rows"),
    )
    return per_batch.withColumn("resent_share", F.col("resent_rows") / F.col("row_count"))


# ---------------------------------------------------------------- incremental exact distinct users


_CODES_DDL = "user_id bigint, user_code bigint"
_BITMAPS_DDL = "site_id bigint, day date, bucket bigint, bitmap binary"


def update_user_bitmaps(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Add the users of ``feed``, the rows that arrived since the last load, to a bitmap store.

    The store keeps a user-code dictionary (``store/codes``, append-only: old
    codes never change) and the bitmaps of each load (``store/bitmaps``, per
    site and day). New users get codes above the stored ones. A day may come
    in several loads, as rows arrive late, and a load may be repeated:
    bitmaps are merged with OR when read, so every user counts once. Returns
    the stored bitmaps, which merge into exact distinct users over any span.
    """
    pairs = feed.select("site_id", utc_date("event_ts").alias("day"), "user_id").distinct()
    bitmaps_path, codes_path = f"{store.rstrip('/')}/bitmaps", f"{store.rstrip('/')}/codes"
    load = uuid.uuid4().hex
    added = agg.extend_dense_codes(read_committed(spark, codes_path, _CODES_DDL), pairs, "user_id", "user_code")
    append_once(added, codes_path, f"codes-{load}")
    coded = pairs.join(read_committed(spark, codes_path, _CODES_DDL), "user_id", "left")
    append_once(agg.distinct_bitmap(coded, ["site_id", "day"], "user_code"), bitmaps_path, f"load-{load}")
    return read_committed(spark, bitmaps_path, _BITMAPS_DDL)


def users_from_stored_bitmaps(stored: DataFrame) -> DataFrame:
    """Exact distinct users per site over every stored day."""
    return agg.merge_bitmaps(stored, ["site_id"], count_col="distinct_users")
