"""Jobs on how users move through the sites: visits, active users, purchase funnels, common audiences, revenue by plan.

All of them read the at-least-once feed directly and come out the same
however often an action was delivered. A user's rows are split by hour, so
one account with a large part of all actions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.functions.text import normalized_token, url_page
from dedupkit.functions.time import utc_date
from dedupkit.operators import rows, timeline
from dedupkit.plans.accounts import account_history
from dedupkit.plans.actions import actions, known_users
from dedupkit.plans.common import write_result

VISIT_GAP = 30 * 60
FUNNEL_SECONDS = 24 * 3600
ACTIVE_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
USER = ["site_id", "user_id"]


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of known users to a site: actions at most 30 minutes apart, with distinct actions and pages."""
    seen = known_users(actions(spark, data_dir)).select(*USER, "event_ts", "action_id", url_page("page_url").alias("page")).distinct()
    visits = timeline.visit_starts(seen, USER, "event_ts", VISIT_GAP)
    return visits.groupBy(*USER, "visit_start").agg(
        F.max("event_ts").alias("visit_end"), F.count_distinct("action_id").alias("actions"), F.count_distinct("page").alias("pages")
    )


def trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per site over the last 1, 7 and 28 days, for every day from the site's first to its last."""
    seen = known_users(actions(spark, data_dir)).select(*USER, utc_date("event_ts").alias("day"))
    return timeline.trailing_distinct(seen, "site_id", "user_id", "day", ACTIVE_DAYS)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the users who viewed a page, then filled a cart, then bought, all within 24 hours.

    Each cart addition takes the latest page view before it and each purchase
    the latest cart addition before it: no other choice leaves more time.
    """
    known = known_users(actions(spark, data_dir))
    # At equal times the later step comes first, so that it does not find the earlier one.
    step = F.when(F.col("name") == "purchase", 1).when(F.col("name") == "add_to_cart", 2).when(F.col("name") == "page_view", 3)
    steps = known.select(*USER, "event_ts", normalized_token("action").alias("name")).withColumn("step", step).where("step is not null").drop("name").distinct()
    order = [F.col("step")]
    viewed = timeline.in_force(steps, USER, "event_ts", order, F.when(F.col("step") == 3, F.col("event_ts")), "viewed")
    carted = timeline.in_force(viewed, USER, "event_ts", order, F.when(F.col("step") == 2, F.col("viewed")), "began")

    def in_time(start: str) -> F.Column:
        return F.unix_micros("event_ts") - F.unix_micros(start) <= FUNNEL_SECONDS * 1_000_000

    reached = F.when(F.col("step") == 3, 1).when((F.col("step") == 2) & in_time("viewed"), 2).when((F.col("step") == 1) & in_time("began"), 3)
    users = carted.groupBy(*USER).agg(F.max(reached).alias("reached"))
    sites = known.select("site_id").distinct().select("site_id", F.explode(F.array(*(F.lit(i) for i in (1, 2, 3)))).alias("step"))
    per_step = users.select("site_id", F.explode(F.sequence(F.lit(1), "reached")).alias("step")).groupBy("site_id", "step").agg(F.count("*").alias("users"))
    return sites.join(per_step, ["site_id", "step"], "left").select("site_id", "step", F.coalesce("users", F.lit(0).cast("long")).alias("users"))


def revenue_by_plan_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue by currency and the plan that each buyer had at the time.

    Later changes of plan never move a purchase. Each action id counts once,
    through its earliest-received copy.
    """
    content = [F.col(c).asc_nulls_last() for c in ("user_id", "event_ts", "action", "currency", "amount")]
    first = rows.keep_top(actions(spark, data_dir), ["action_id"], [F.col("received_ts").asc(), F.col("batch_id").asc(), *content])
    bought = first.where(normalized_token("action") == "purchase").select(F.col("user_id").alias("account_id"), "event_ts", "currency", "amount")
    with_plan = timeline.as_of(bought, account_history(spark, data_dir), ["account_id"], "event_ts", "valid_from", ["plan"])
    return with_plan.groupBy("plan", "currency").agg(
        F.count("*").alias("purchases"), F.count_distinct("account_id").alias("buyers"), F.sum("amount").cast("decimal(38,2)").alias("revenue")
    )


def site_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per two sites with common users: how many, and their share of all users of either site.

    Users are first counted by the exact set of sites they use. Pairs are made
    once for each set, not for each user.
    """
    used = known_users(actions(spark, data_dir)).select("user_id", "site_id").distinct()
    sets = used.groupBy("user_id").agg(F.sort_array(F.collect_list("site_id")).alias("sites")).groupBy("sites").agg(F.count("*").alias("users"))
    sets = write_result(sets, "site_sets")
    audience = sets.select(F.explode("sites").alias("site"), "users").groupBy("site").agg(F.sum("users").alias("users"))
    first = sets.select("sites", "users", F.posexplode("sites").alias("at", "site_a"))
    later = F.expr("slice(sites, at + 2, size(sites))")
    shared = first.select("site_a", F.explode(later).alias("site_b"), "users").groupBy("site_a", "site_b").agg(F.sum("users").alias("shared_users"))
    of_a, of_b = (audience.select(F.col("site").alias(f"site_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    return shared.join(of_a, "site_a").join(of_b, "site_b").select(
        "site_a", "site_b", "shared_users", (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("similarity")
    )
