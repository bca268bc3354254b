"""Jobs over the account change feed and the stored account snapshot.

``account_versions`` holds one row per received copy of a change, each
carrying the whole record; ``account_snapshot`` is the stored state at a
point in time. The newest version of an account is the one with the highest
``version`` (NULL lowest), then the latest ``updated_ts``, then the highest
``change_id``. Tombstones (``is_deleted`` true) stay as rows wherever state
is stored, so an older version arriving late cannot revive an account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dedupkit.functions.text import normalized_email, phone_key, strip_edges
from dedupkit.functions.time import utc_bucket_start
from dedupkit.operators import aggregates as agg
from dedupkit.operators import graph, joins, rows
from dedupkit.plans.common import write_result
from dedupkit.session import new_run_dir
from dedupkit.sources.snapshots import compact
from dedupkit.sources.tables import ACCOUNT_VERSIONS_DDL, table

ACCOUNT_COLUMNS = [
    "account_id", "change_id", "version", "updated_ts", "email", "phone", "display_name",
    "country", "plan", "balance", "is_deleted", "merged_into", "source",
]
SNAPSHOT_COLUMNS = ACCOUNT_COLUMNS[:-1]
PROFILE_FIELDS = ["email", "phone", "display_name", "country", "plan", "balance"]
# Fields whose change makes a new version a real change, in report order.
CHANGE_FIELDS = ["email", "phone", "display_name", "country", "plan", "balance", "is_deleted"]
CONFLICT_FIELDS = [*CHANGE_FIELDS, "merged_into"]

# Versions per bucket when an account's history is split over several tasks.
VERSION_BUCKET = 1024

# Seconds of history per bucket where it is read in order of time.
HISTORY_BUCKET = 86_400

# The first day of the report on plan movements.
MOVEMENTS_FROM = "2026-03-16"

# The point in time of the as-of report.
AS_OF = "2026-03-20T00:00:00Z"


def newest() -> list[F.Column]:
    """Highest version (NULL lowest), then latest updated_ts, then highest change_id."""
    return [F.col("version").desc_nulls_last(), F.col("updated_ts").desc_nulls_last(), F.col("change_id").desc()]


def history() -> list[F.Column]:
    """Ascending history order: NULL versions first, then by time and change id."""
    return [F.col("version").asc_nulls_first(), F.col("updated_ts").asc(), F.col("change_id").asc()]


def newest_feed_wins() -> list[F.Column]:
    """``newest``, with a feed row beating a snapshot row that carries the same change."""
    return [*newest(), F.col("__from_feed").desc()]


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account change feed, read with its declared schema."""
    return table(spark, data_dir, "account_versions")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored account snapshot, read with its declared schema."""
    return table(spark, data_dir, "account_snapshot")


def unique_changes(df: DataFrame) -> DataFrame:
    """One row per change id; copies of a change are identical."""
    return df.dropDuplicates(["change_id"])


def newest_versions(df: DataFrame) -> DataFrame:
    """The newest row of every account, tombstones kept."""
    return rows.keep_top(df, ["account_id"], newest())


def live_accounts(df: DataFrame) -> DataFrame:
    """The newest row of every account whose newest row is not a tombstone."""
    return rows.current_rows(df, ["account_id"], newest(), "is_deleted")


# ---------------------------------------------------------------- snapshots


def compact_account_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write a snapshot with the newest version of every account, tombstones kept."""
    target = out or new_run_dir(spark, "account_snapshot")
    return compact(spark, f"{data_dir.rstrip('/')}/account_versions.parquet", target, ["account_id"], by=newest(), schema=ACCOUNT_VERSIONS_DDL)


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts: the newest version of each account that is not a tombstone."""
    return live_accounts(versions(spark, data_dir))


def flag_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row, flagged when superseded, with its account's surviving change."""
    return rows.flag_duplicates(versions(spark, data_dir), ["account_id"], newest(), "change_id", "is_duplicate", "survivor_change_id")


def retain_recent_versions(spark: SparkSession, data_dir: str, n: int = 3, out: str | None = None) -> DataFrame:
    """Write the ``n`` newest distinct changes of every account, with their rank."""
    kept = rows.keep_top(unique_changes(versions(spark, data_dir)), ["account_id"], newest(), n, rank_col="rank")
    return write_result(kept.select(*ACCOUNT_COLUMNS, F.col("rank").cast("int")), "account_history", out)


def apply_feed(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert a feed into a snapshot: newest per account, the feed winning a shared change."""
    stored = base.select(*SNAPSHOT_COLUMNS, F.lit(None).cast("string").alias("source"), F.lit(0).alias("__from_feed"))
    changes = feed.select(*ACCOUNT_COLUMNS, F.lit(1).alias("__from_feed"))
    return joins.upsert(stored, changes, ["account_id"], newest_feed_wins()).drop("__from_feed")


def upsert_account_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change feed to the stored snapshot and write the new snapshot."""
    new = apply_feed(snapshot(spark, data_dir), versions(spark, data_dir))
    return write_result(new, "account_snapshot", out)


def new_accounts_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in the feed but not in the snapshot, each with its newest feed row."""
    return joins.new_rows(versions(spark, data_dir), snapshot(spark, data_dir), ["account_id"], newest())


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account that changes between the old and the upserted snapshot."""
    old = snapshot(spark, data_dir).select(
        "account_id",
        F.col("change_id").alias("old_change_id"),
        F.col("version").alias("old_version"),
        F.coalesce("is_deleted", F.lit(False)).alias("old_deleted"),
    )
    new = apply_feed(snapshot(spark, data_dir), versions(spark, data_dir)).select(
        "account_id",
        F.col("change_id").alias("new_change_id"),
        F.col("version").alias("new_version"),
        F.coalesce("is_deleted", F.lit(False)).alias("new_deleted"),
    )
    joined = new.join(old, "account_id", "left").where(
        F.col("old_change_id").isNull() | (F.col("old_change_id") != F.col("new_change_id"))
    )
    kind = (
        F.when(F.col("old_change_id").isNull(), "added")
        .when(F.col("new_deleted") & ~F.col("old_deleted"), "deleted")
        .when(F.col("old_deleted") & ~F.col("new_deleted"), "revived")
        .otherwise("changed")
    )
    return joined.select("account_id", kind.alias("kind"), "old_version", "new_version", "old_change_id", "new_change_id")


def accounts_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """Live accounts at ``at``: snapshot and feed changes made strictly before it."""
    t = F.to_timestamp(F.lit(at))
    base = snapshot(spark, data_dir).where(F.col("updated_ts") < t)
    feed = versions(spark, data_dir).where(F.col("updated_ts") < t)
    state = apply_feed(base, feed)
    return state.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- history and conflicts


def account_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that differ from the account's previous change, with the fields that changed."""
    df = unique_changes(versions(spark, data_dir))
    value = F.struct(*[F.col(c) for c in CHANGE_FIELDS])
    # One system account is rewritten very often: spread each account's history
    # over version buckets (NULL versions first, as in the history order).
    bucket = F.coalesce(F.floor(F.col("version") / VERSION_BUCKET), F.lit(-(2**62)))
    with_prev = rows.with_neighbor(df, ["account_id"], history(), value, "__prev", split=bucket)
    changed = F.filter(
        F.array(*[F.when(~F.col("__prev").getField(c).eqNullSafe(F.col(c)), F.lit(c)) for c in CHANGE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    out = with_prev.withColumn(
        "changed_fields",
        F.when(F.col("__prev").isNull(), F.array(*[F.lit(c) for c in CHANGE_FIELDS])).otherwise(changed),
    )
    return out.where(F.size("changed_fields") > 0).select("account_id", "change_id", "version", "updated_ts", "changed_fields")


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(account, version) pairs holding two or more different changes."""
    df = unique_changes(versions(spark, data_dir)).where(F.col("version").isNotNull())
    per_content = df.groupBy("account_id", "version", *CONFLICT_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_content.groupBy("account_id", "version")
        .agg(F.sum("n").alias("changes"), F.count(F.lit(1)).alias("contents"))
        .where(F.col("changes") >= 2)
        .select("account_id", "version", "changes", (F.col("contents") > 1).alias("differing"))
    )


def coalesce_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-known profile: per field the newest non-NULL value across versions."""
    newest_state = F.struct(F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"), F.col("version").alias("latest_version"))
    df = versions(spark, data_dir).withColumn("state", newest_state)
    order = [F.col("version"), F.col("updated_ts"), F.col("change_id")]
    return agg.coalesce_duplicates(df, ["account_id"], order, [*PROFILE_FIELDS, "state"]).select("account_id", *PROFILE_FIELDS, "state.*")


# ---------------------------------------------------------------- history


def changes_in_force(changes: DataFrame) -> DataFrame:
    """The changes that were at some time the newest of their account.

    Looking back from any instant, the newest change is the one with the
    highest version. A change that arrives under a lower version than an
    earlier one never takes effect.
    """
    ranked = changes.withColumn("rank", F.struct("version", "updated_ts", "change_id"))
    # Of changes made at the same instant only the newest can count.
    latest = ranked.groupBy("account_id", "updated_ts").agg(F.max("rank").alias("rank"))
    day = utc_bucket_start("updated_ts", HISTORY_BUCKET)
    days = latest.groupBy("account_id", day.alias("day")).agg(F.max("rank").alias("best"))
    before = days.withColumn("best before", F.max("best").over(Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)))
    so_far = Window.partitionBy("account_id", "day").orderBy("updated_ts").rowsBetween(Window.unboundedPreceding, 0)
    effective = (
        latest.withColumn("day", day).withColumn("best so far", F.max("rank").over(so_far)).join(before.drop("best"), ["account_id", "day"])
        .where((F.col("rank") == F.col("best so far")) & (F.col("best before").isNull() | (F.col("rank") > F.col("best before"))))
    )
    return ranked.drop("rank").join(effective.select("rank.change_id"), "change_id", "left_semi")


def account_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the history of every account: one row per period in which its record stayed the same.

    Periods follow one another without gaps; the last has no end. Deleted
    accounts keep theirs. On a change both in the snapshot and in the feed the
    feed's row counts.
    """
    cols = ["account_id", "change_id", "version", "updated_ts", *CHANGE_FIELDS]
    stored = snapshot(spark, data_dir).select(*cols, F.lit(0).alias("__from_feed"))
    feed = versions(spark, data_dir).select(*cols, F.lit(1).alias("__from_feed"))
    changes = rows.keep_top(stored.unionByName(feed), ["change_id"], [F.col("__from_feed").desc()]).drop("__from_feed")
    by_time, day = [F.col("updated_ts")], utc_bucket_start("updated_ts", HISTORY_BUCKET)
    effective = write_result(changes_in_force(changes), "account_changes_in_force")
    periods = rows.drop_repeats(effective, ["account_id"], by_time, CHANGE_FIELDS, split=day)
    ended = rows.with_neighbor(periods, ["account_id"], by_time, F.col("updated_ts"), "valid_to", split=day, direction="next")
    return write_result(ended.select("account_id", F.col("updated_ts").alias("valid_from"), "valid_to", *CHANGE_FIELDS), "account_history", out)


def plan_movements(spark: SparkSession, data_dir: str, first_day: str = MOVEMENTS_FROM) -> DataFrame:
    """Per day and plan, the live accounts at both midnights and what lies between: opened, closed, moved in, moved out.

    Only the record in force at a midnight counts. An account is read once for
    each of its changes, not for each day; the totals of a plan add up from
    its daily movements.
    """
    midnight = lambda c: F.ceil(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")  # the first midnight at or after
    history = account_history(spark, data_dir).select(
        "account_id", midnight("valid_from").alias("seen"), midnight("valid_to").alias("gone"),
        F.when(~F.col("is_deleted").eqNullSafe(True), F.struct("plan")).alias("now"),
    )
    # At most one record per account and midnight is left, so a window holds no more rows than there are days.
    before = F.lag("now").over(Window.partitionBy("account_id").orderBy("seen"))
    steps = history.where("gone is null or seen < gone").withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    kinds = ["opened", "moved_in", "closed", "moved_out"]
    came = F.when(F.col("before").isNull(), "opened").otherwise("moved_in")
    went = F.when(F.col("now").isNull(), "closed").otherwise("moved_out")
    moves = steps.select(
        F.date_from_unix_date(F.col("seen") - 1).alias("day"),
        F.explode(F.array(F.struct(F.col("now").alias("of"), came.alias("kind")), F.struct(F.col("before").alias("of"), went.alias("kind")))).alias("m"),
    ).where("m.of is not null")
    daily = write_result(moves.groupBy("day", F.col("m.of.plan").alias("plan")).agg(*(F.count_if(F.col("m.kind") == k).alias(k) for k in kinds)), "plan_moves")
    changed = versions(spark, data_dir).select("updated_ts").unionByName(snapshot(spark, data_dir).select("updated_ts"))
    last_day = changed.agg(F.date_from_unix_date(F.floor(F.unix_micros(F.max("updated_ts")) / F.lit(86_400_000_000)).cast("int"))).first()[0]
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    quiet = daily.select("plan").distinct().where(start <= end).select(F.explode(F.sequence(start, end)).alias("day"), "plan", *(F.lit(0).alias(k) for k in kinds))
    days = daily.unionByName(quiet).groupBy("day", "plan").agg(*(F.sum(k).alias(k) for k in kinds))
    net = F.col("opened") + F.col("moved_in") - F.col("closed") - F.col("moved_out")
    at_end = F.sum(net).over(Window.partitionBy("plan").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("at_end", at_end).withColumn("at_start", F.col("at_end") - net).where(
        F.col("day").between(start, end) & (F.greatest("at_start", "at_end", *kinds) > 0)
    ).select("day", "plan", "at_start", *kinds, "at_end")


# ---------------------------------------------------------------- identity


def live_accounts_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts per plan and (trimmed, upper-cased) country."""
    live = current_accounts(spark, data_dir)
    return live.groupBy("plan", F.upper(strip_edges("country")).alias("country")).agg(F.count(F.lit(1)).alias("accounts"))


def duplicate_email_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized emails shared by two or more live accounts, with the account ids."""
    live = current_accounts(spark, data_dir).select("account_id", normalized_email("email").alias("email"))
    return (
        live.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list("account_id")).alias("account_ids"))
        .where(F.col("accounts") >= 2)
    )


def contact_keys() -> list[F.Column]:
    """What links an account to others of the same person: its normalized email and phone."""
    return [F.concat(F.lit("e:"), normalized_email("email")), F.concat(F.lit("p:"), phone_key("phone"))]


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts clustered by shared normalized email or phone, transitively."""
    live = current_accounts(spark, data_dir).select("account_id", "email", "phone")
    links = live.select("account_id", F.explode(F.array(*contact_keys())).alias("attr"))
    # Accounts without a usable email or phone stay as their own cluster.
    components = graph.connected_components(links, "account_id", "attr")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "account_id",
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )


def merge_people_records(spark: SparkSession, data_dir: str, map_out: str | None = None) -> DataFrame:
    """One best-known record per person, over all live accounts that belong together.

    Accounts link by email or phone, or when one was merged into the other.
    Each field comes from the newest account that has it. The map from
    ``account_id`` to ``person_id`` is written to ``map_out`` (a fresh folder by
    default).
    """
    state = upsert_account_snapshot(spark, data_dir)
    live = state.where(~F.coalesce("is_deleted", F.lit(False)))
    own = live.select("account_id", F.explode(F.array(*contact_keys(), F.concat(F.lit("a:"), "account_id"))).alias("attr"))
    # A merge links two accounts only while both are live.
    merged = live.select("account_id", F.col("merged_into").alias("into")).join(live.select(F.col("account_id").alias("into")), "into", "left_semi")
    links = own.unionByName(merged.select("account_id", F.concat(F.lit("a:"), "into").alias("attr")))
    people = write_result(graph.connected_components(links, "account_id", "attr").withColumnRenamed("component", "person_id"), "people", map_out)
    members = live.join(people, "account_id")
    newest_account = [F.col("updated_ts"), F.col("change_id"), F.col("account_id")]
    known = agg.coalesce_duplicates(members, ["person_id"], newest_account, PROFILE_FIELDS[:-1])
    totals = members.groupBy("person_id").agg(F.count("*").alias("accounts"), F.sum("balance").cast("decimal(38,2)").alias("balance"))
    return known.join(totals, "person_id").select("person_id", "accounts", *PROFILE_FIELDS)


def merge_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``account_id -> merged_into`` of the newest row of every account, self-merges ignored."""
    newest = newest_versions(versions(spark, data_dir))
    return newest.where(F.col("merged_into").isNotNull() & (F.col("merged_into") != F.col("account_id"))).select(
        "account_id", "merged_into"
    )


def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final survivor and hop count of every merged account; NULL on cycles."""
    resolved = graph.follow_pointers(merge_pointers(spark, data_dir), "account_id", "merged_into")
    return resolved.select("account_id", F.col("survivor").alias("survivor_id"), "hops")


def distinct_people_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct people per site, accounts merged into one another counted once."""
    pairs = table(spark, data_dir, "user_actions").where(F.col("user_id").isNotNull()).select("site_id", "user_id").distinct()
    chains = resolve_merge_chains(spark, data_dir).select(F.col("account_id").alias("user_id"), "survivor_id")
    people = pairs.join(chains, "user_id", "left").withColumn("person", F.coalesce("survivor_id", "user_id"))
    return people.groupBy("site_id").agg(
        F.count_distinct("person").alias("people"),
        F.count_distinct("user_id").alias("accounts"),
    )
