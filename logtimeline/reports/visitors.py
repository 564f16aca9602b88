"""Session, funnel, traffic source and linked account reports. All take `parsed_requests`."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import SECOND, bucket_number, utc_date
from logtimeline.functions.uris import (
    INTERNAL_REFERRER_PATTERN,
    referring_page,
    referrer_host,
)
from logtimeline.operators.components import connected_components
from logtimeline.operators.sessions import SESSION_GAP, label_sessions
from logtimeline.operators.traffic import total_bytes
from logtimeline.sources.topic_store import MESSAGE_KEY
from logtimeline.workspace import materialize

CHECKOUT_STEPS = ("search", "item", "basket", "checkout")


def sessionize_requests(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize requests by site, client IP and user agent, with `gap` as the inactivity timeout."""
    client_keys = ["site", "client_ip", "agent"]
    sort_key = F.struct("stamp_us", *MESSAGE_KEY)
    spans = materialize(
        requests.withColumn("agent", F.coalesce("agent", F.lit("-")))
        .groupBy(
            *client_keys, "page", bucket_number(F.col("stamp_us"), gap).alias("slot")
        )
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("requests"),
            F.count_if("is_server_error").alias("server_errors"),
            total_bytes(),
        )
    )
    bounds = {"first_us": F.col("first.stamp_us"), "last_us": F.col("last.stamp_us")}
    return (
        label_sessions(spans.withColumns(bounds), client_keys, gap)
        .groupBy(
            *client_keys,
            F.timestamp_micros("started_us").alias("started_at"),
            F.timestamp_micros("ended_us").alias("ended_at"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("page").alias("pages"),
            F.min_by("page", "first").alias("entry_page"),
            F.max_by("page", "last").alias("exit_page"),
            F.sum("server_errors").alias("server_errors"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def compute_funnel(
    requests: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS
) -> DataFrame:
    """Count signed-in users who successfully loaded each funnel step in order, per site and day.

    To avoid collecting all of a user's events for a day, each second is reduced to a transition
    table from starting stage to resulting stage. The tables are then applied in time order.
    """
    user_keys = ["site", "log_day", "user_name"]
    step = F.array_position(F.lit(list(steps)), F.col("page"))
    # Break timestamp ties by descending step so that simultaneous events cannot form a sequence.
    step_event = F.when(step > 0, F.struct("stamp_us", -step, step.alias("step")))

    def advance_stage(stage: Column) -> Column:
        return F.aggregate(
            "events",
            stage,
            lambda acc, event: acc + (event.step == acc + 1).cast("int"),
        )

    transitions = F.transform(F.sequence(F.lit(0), F.lit(len(steps))), advance_stage)
    transitions_by_second = F.sort_array(
        F.collect_list(F.struct("second", transitions.alias("moves")))
    )
    final_stage = F.aggregate(
        transitions_by_second, F.lit(0), lambda acc, entry: entry.moves[acc]
    )
    return (
        requests.filter(F.col("user_name").isNotNull() & (F.col("status_code") < 400))
        .withColumn("log_day", utc_date(F.col("moment")))
        .groupBy(
            *user_keys,
            F.when(step > 0, bucket_number(F.col("stamp_us"), SECOND)).alias("second"),
        )
        .agg(F.sort_array(F.collect_set(step_event)).alias("events"))
        .groupBy(user_keys)
        .agg(final_stage.alias("stage"))
        .groupBy("site", "log_day")
        .agg(
            F.count("*").alias("users"),
            *(
                F.count_if(F.col("stage") >= step_no).alias(f"reached_{name}")
                for step_no, name in enumerate(steps, 1)
            ),
        )
    )


def traffic_sources(
    requests: DataFrame, internal_pattern: str = INTERNAL_REFERRER_PATTERN
) -> DataFrame:
    """Return request counts and the top landing page per site and external referrer host."""
    source_keys = ["site", "source_host"]
    referrer = F.col("referrer")
    is_page_group = F.col("page").isNotNull()
    counts = (
        requests.filter(referring_page(referrer, internal_pattern).isNull())
        .withColumn("source_host", referrer_host(referrer))
        .groupingSets(
            [[*source_keys, "page"], [*source_keys, "client_ip"]],
            *source_keys,
            "page",
            "client_ip",
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("status_code") == 404).alias("missing"),
        )
    )
    return counts.groupBy(source_keys).agg(
        F.sum(F.when(is_page_group, F.col("n"))).alias("requests"),
        F.count("client_ip").alias("clients"),
        F.min_by("page", F.when(is_page_group, F.struct(-F.col("n"), "page"))).alias(
            "top_page"
        ),
        F.sum(F.when(is_page_group, F.col("missing"))).alias("not_found"),
    )


def linked_users(requests: DataFrame, max_users_per_ip: int = 20) -> DataFrame:
    """Group accounts into connected components linked by shared IP addresses.

    An IP with more than `max_users_per_ip` accounts is treated as a shared gateway and ignored.
    """
    user = F.col("user_name")
    user_ips = materialize(
        requests.filter(user.isNotNull()).select(user, "client_ip").distinct()
    )
    eligible_ips = materialize(
        user_ips.groupBy("client_ip")
        .agg(F.count("*").alias("users"), F.min(user).alias("owner"))
        .filter(F.col("users") <= max_users_per_ip)
    )
    # Linking each IP's users to one representative yields the same components as linking all pairs.
    edges = (
        user_ips.join(eligible_ips, "client_ip")
        .filter(user != F.col("owner"))
        .select(user, "owner")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_name")

    ip_ownership = user_ips.select(user, F.lit(0).alias("owned")).union(
        eligible_ips.select("owner", F.lit(1))
    )
    members = materialize(
        ip_ownership.groupBy(user)
        .agg(F.sum("owned").alias("owned"))
        .join(components, "user_name", "left")
        .select(user, F.coalesce("root", user).alias("group_name"), "owned")
    )
    group_stats = members.groupBy("group_name").agg(
        F.count("*").alias("group_users"), F.sum("owned").alias("group_addresses")
    )
    return members.join(materialize(group_stats), "group_name").select(
        user, "group_name", "group_users", "group_addresses"
    )
