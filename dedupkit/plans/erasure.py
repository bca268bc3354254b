"""Erasing people who deleted their account, from every table that holds rows about them.

Layout of a store::

    <store>/accounts   ids of all accounts ever erased
    <store>/posts      ids of all their posts
    <store>/receipts   per run, what it removed for each account
    <store>/tables/run=<id>/<name>.parquet   the tables without the erased rows

Both lists are written before the tables and outlive the rows they name. A copy
that is delivered later finds its account listed and is left out, although
nothing else says any more that the account was deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.operators import graph
from dedupkit.plans.accounts import upsert_account_snapshot
from dedupkit.session import new_run_dir
from dedupkit.sources.batches import append_once, read_committed
from dedupkit.sources.tables import table

#: The tables that hold rows about people, each with the column that names the account or post.
ABOUT_ACCOUNTS = {"account_snapshot": "account_id", "account_versions": "account_id", "user_actions": "user_id", "posts": "user_id"}
ABOUT_POSTS = {"post_ratings": "post_id"}
RECEIPT = "account_id bigint, account_rows bigint, action_rows bigint, post_rows bigint, rating_rows bigint"


def deleted_people(state: DataFrame) -> DataFrame:
    """Ids of accounts that are deleted, or were merged into one that is.

    ``state`` has one row per account. Merges that end at an unknown account
    or run in a circle delete nothing.
    """
    merged = state.where("merged_into is not null and merged_into <> account_id")
    ends = graph.follow_pointers(merged.select("account_id", "merged_into"), "account_id", "merged_into").select("account_id", F.col("survivor").alias("end"))
    own = state.where("merged_into is null or merged_into = account_id").select("account_id", F.col("account_id").alias("end"))
    return own.unionByName(ends).join(state.where("is_deleted").select(F.col("account_id").alias("end")), "end", "left_semi").select("account_id")


def _listed(found: DataFrame, path: str, run: str) -> DataFrame:
    """Add the ids that the list at ``path`` lacks, and return the whole list."""
    spark = found.sparkSession
    append_once(found.distinct().join(read_committed(spark, path, found.schema), found.columns, "left_anti"), path, run)
    return read_committed(spark, path, found.schema)


def without_erased(df: DataFrame, col: str, erased: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not in the one-column list ``erased``; all others stay as often as they occur."""
    return df.join(erased.select(F.col(erased.columns[0]).alias("erased id")), F.col(col) == F.col("erased id"), "left_anti")


def erase_people(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Write all tables without the rows of deleted people, and return the receipt of this run.

    People erased by earlier runs stay erased; they are on the receipt with
    the copies of their rows that came back. A run that was interrupted is
    simply repeated: it finds the lists and writes its tables anew.
    """
    run, root = uuid.uuid4().hex, store.rstrip("/")
    accounts = _listed(deleted_people(upsert_account_snapshot(spark, data_dir)), f"{root}/accounts", run)
    data = {name: table(spark, data_dir, name) for name in [*ABOUT_ACCOUNTS, *ABOUT_POSTS]}
    theirs = data["posts"].select("post_id", F.col("user_id").alias("account_id")).join(accounts, "account_id", "left_semi").distinct()
    posts = _listed(theirs.select("post_id", "account_id"), f"{root}/posts", run)
    for name, df in data.items():
        col, erased = (ABOUT_POSTS[name], posts) if name in ABOUT_POSTS else (ABOUT_ACCOUNTS[name], accounts)
        without_erased(df, col, erased).write.mode("errorifexists").parquet(f"{root}/tables/run={run}/{name}.parquet")

    kinds = {"account_snapshot": "account_rows", "account_versions": "account_rows", "user_actions": "action_rows", "posts": "post_rows"}
    none = {kind: F.lit(0).cast("long") for kind in ("account_rows", "action_rows", "post_rows", "rating_rows")}

    def counted(rows: DataFrame, col: str, kind: str) -> DataFrame:
        return rows.groupBy(F.col(col).alias("account_id")).agg(F.count("*").alias("n")).select("account_id", *((F.col("n") if k == kind else zero).alias(k) for k, zero in none.items()))

    removed = accounts.select("account_id", *(zero.alias(k) for k, zero in none.items()))
    for name, kind in kinds.items():
        removed = removed.unionByName(counted(data[name], ABOUT_ACCOUNTS[name], kind))
    per_post = data["post_ratings"].groupBy("post_id").agg(F.count("*").alias("ratings")).join(posts, "post_id")
    ratings = per_post.groupBy("account_id").agg(F.sum("ratings").alias("rating_rows")).select("account_id", *(F.col(k) if k == "rating_rows" else zero.alias(k) for k, zero in none.items()))
    receipt = removed.unionByName(ratings).join(accounts, "account_id", "left_semi").groupBy("account_id").agg(*(F.sum(k).alias(k) for k in none))
    append_once(receipt, f"{root}/receipts", run)
    return spark.read.schema(RECEIPT).parquet(f"{root}/receipts/token={run}/attempt=*").select("account_id", *none)


def erase_deleted_people(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Erase deleted people from all tables, with the lists kept in ``store`` (a new one by default)."""
    return erase_people(spark, data_dir, store or new_run_dir(spark, "erased_people"))
