"""Case reports for the detected gangs (summary, members and leads), keyed by the merged report's gang IDs.

Run these jobs with ``from_stored`` after a period's run to reuse that run's gangs and scores without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.behavior.arbitrage import tagged_devices
from ringsieve.columns import RISK_TIERS
from ringsieve.extracts.profile import load_screened_profile
from ringsieve.gangs.identity import (
    get_gang_devices,
    load_gang_membership,
    load_identity_graph,
    build_identity_edges,
)
from ringsieve.gangs.routes import route_gang_members
from ringsieve.gangs.tags import analyst_tags, community_tags
from ringsieve.investigation.communities import (
    COMMUNITY_RANKINGS,
    build_activity_chart,
    compute_community_totals,
    aggregate_device_activity,
    extract_subgraphs,
    with_abuse_labels,
)
from ringsieve.investigation.devices import (
    NO_GANG,
    UNSCORED,
    award_badges,
    with_script_verdicts,
)
from ringsieve.investigation.watchlist import watchlist_matches
from ringsieve.operators.joins import lookup, bloom_prefilter
from ringsieve.operators.ordering import add_row_numbers, rank_within_groups
from ringsieve.scoring.tiers import VOTES, scored_devices
from ringsieve.session import materialize, run_concurrently_as_list
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.bookings import prepare_orders
from ringsieve.sources.schemas import MONEY
from ringsieve.sources.store import OutputStore

GANG_RANKINGS = COMMUNITY_RANKINGS | {"tag": "tag_cnt", "machine": "machine_devices"}

# In the all-tier graph, a gang is flagged for review if it reaches this node count or this share of high-tier devices.
WIDE_RISK_NODES = 5
WIDE_RISK_HIGH_SHARE = 0.5


def gang_risk_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    by: str = "comp",
    ascending: bool = False,
) -> DataFrame:
    """Write a ranked summary of each detected gang's members, tiers, model votes, amounts, abuse labels and tags.

    ``by`` selects the ranking metric: ``comp``, ``refund``, ``order``, ``device``, ``scalper``, ``intercept``,
    ``tag`` or ``machine``. The rank is written to ``<by>_rank``, in descending order unless ``ascending`` is set.
    """
    if by not in GANG_RANKINGS:
        raise ValueError(
            f"gangs are ranked by one of {', '.join(GANG_RANKINGS)}, not {by!r}"
        )
    case_tags = spark.read.parquet(f"{data_dir}/case_tags.parquet")
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    graph = load_identity_graph(spark, data_dir, settings, profile)
    scores, membership, device_tags = run_concurrently_as_list(
        spark,
        lambda: scored_devices(spark, data_dir, settings, profile),
        lambda: load_gang_membership(spark, settings, graph.edges),
        lambda: materialize(
            tagged_devices(spark, data_dir, settings, graph.communities, profile)
        ),
    )

    members = get_gang_devices(membership).toDF("device_id", "community")
    gangs = membership.select(
        F.col("community_id").alias("community"), "community_size", "is_high_risk_gang"
    ).distinct()
    risk_stats = (
        with_script_verdicts(spark, data_dir, members)
        .join(scores, "device_id", "left")
        .groupBy("community")
        .agg(
            F.sort_array(F.collect_list("device_id")).alias("devices"),
            *(
                F.count_if(F.col("risk_level") == tier).alias(f"{tier}_cnt")
                for tier in RISK_TIERS
            ),
            *(
                F.coalesce(F.sum(vote_col), F.lit(0)).alias(vote_col)
                for vote_col in [*VOTES.values(), "vote_anomaly_cnt"]
            ),
            F.count_if("is_scripted").alias("machine_devices"),
        )
    )
    summary = (
        with_abuse_labels(compute_community_totals(profile, members))
        .join(gangs, "community")
        .join(risk_stats, "community")
        .join(
            community_tags(members, device_tags, analyst_tags(case_tags, members)),
            "community",
        )
    )

    sort_order = [
        F.asc(GANG_RANKINGS[by]) if ascending else F.desc(GANG_RANKINGS[by]),
        "community",
    ]
    high_share = F.col("high_cnt") / F.col("device_cnt")
    is_high_risk_wide = (F.col("community_size") >= WIDE_RISK_NODES) | (
        F.round(high_share, 3) >= WIDE_RISK_HIGH_SHARE
    )
    ranked_gangs = add_row_numbers(
        materialize(summary), sort_order, f"{by}_rank"
    ).select(
        F.col("community").alias("community_id"),
        f"{by}_rank",
        "community_size",
        "is_high_risk_gang",
        "devices",
        "device_cnt",
        *(f"{tier}_cnt" for tier in RISK_TIERS),
        high_share.alias("high_share"),
        is_high_risk_wide.cast("int").alias("is_high_risk_wide"),
        *VOTES.values(),
        "vote_anomaly_cnt",
        "rule_hit_cnt",
        "machine_devices",
        "flight_total_order_cnt",
        "flight_refund_order_cnt",
        "flight_scalper_cnt",
        "flight_intercept_cnt",
        "flight_pay_ok_order_amount",
        "flight_refund_amount",
        "flight_comp_total_amount",
        "labels",
        "risk_tags",
        "tag_cnt",
    )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("gang_risk_summary", settings.as_of)
        .write(ranked_gangs)
    )


def gang_drilldown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    gangs: Sequence[int] = (),
) -> DataFrame:
    """Report each gang member's tier, badges, and the identities and active days it shares with other members.

    Writes the members, each gang's subgraph and its daily activity, sorted by gang ID. ``gangs`` filters all
    three outputs to the given IDs and adds the suffix ``_selected`` to their names.
    """
    raw_orders = spark.read.parquet(f"{data_dir}/raw_orders.parquet")
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    graph = load_identity_graph(spark, data_dir, settings, profile)
    scores, membership, badges = run_concurrently_as_list(
        spark,
        lambda: scored_devices(spark, data_dir, settings, profile),
        lambda: load_gang_membership(spark, settings, graph.edges),
        lambda: materialize(
            award_badges(spark, data_dir, settings, profile, graph.communities)
        ),
    )
    nodes = membership.withColumnsRenamed(
        {"community_id": "community", "community_size": "total_nodes"}
    )
    if gangs:
        nodes = nodes.filter(F.col("community").isin(list(gangs)))
    is_device = F.col("node_type") == "device"
    in_gang = F.col("community").isNotNull()
    pay_tool_counts = profile.select(
        "device_id", F.col("flight_distinct_pay_tool_cnt").alias("pay_tool_cnt")
    )
    devices = nodes.filter(is_device).select(
        F.col("node").alias("device_id"), "community"
    )

    members = devices.filter(in_gang).join(pay_tool_counts, "device_id")
    ranks = rank_within_groups(
        members,
        ["community"],
        [F.desc("pay_tool_cnt"), "device_id"],
        "device_rank",
        "device_cnt",
    )

    member_edges = materialize(
        graph.edges.select("device_id", "entity_node").join(
            devices.filter(in_gang), "device_id"
        )
    )
    entity_communities = nodes.filter(~is_device).select(
        F.col("node").alias("entity_node"), "community", F.lit(True).alias("is_inner")
    )
    entity_device_counts = (
        member_edges.groupBy("entity_node", "community")
        .count()
        .join(entity_communities, ["entity_node", "community"], "left")
    )
    # The profile lists at most 100 identities of each type, which bounds the array size per device.
    shared_entities = F.sort_array(
        F.collect_list(F.when(F.col("count") > 1, F.col("entity_node")))
    )
    edge_stats = (
        lookup(member_edges, entity_device_counts, ["entity_node", "community"])
        .groupBy("device_id")
        .agg(
            F.count("is_inner").alias("inner_degree"),
            shared_entities.alias("shared_entities"),
        )
    )

    daily_activity, activity_summary = aggregate_device_activity(raw_orders, devices)
    daily_device_counts = (
        daily_activity.filter(in_gang).groupBy("community", "order_date").count()
    )
    active_day_counts = (
        lookup(
            daily_activity,
            daily_device_counts,
            ["community", "order_date"],
            spread_by="device_id",
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("active_day_cnt"),
            F.count_if(F.col("count") > 1).alias("joint_day_cnt"),
        )
    )

    device_details = (
        devices.join(pay_tool_counts, "device_id")
        .join(ranks.select("device_id", "device_rank"), "device_id", "left")
        .join(scores, "device_id", "left")
        .join(badges, "device_id", "left")
        .join(edge_stats, "device_id", "left")
        .join(active_day_counts, "device_id", "left")
        .join(activity_summary.select("device_id", "main_ip"), "device_id", "left")
        .fillna(0, ["active_day_cnt", "joint_day_cnt"])
        .select(
            "device_id",
            "community",
            "device_rank",
            "risk_level",
            "vote_anomaly_cnt",
            "rule_hit_cnt",
            "badges",
            "pay_tool_cnt",
            "inner_degree",
            "shared_entities",
            "active_day_cnt",
            F.when(in_gang, F.col("joint_day_cnt")).alias("joint_day_cnt"),
            "main_ip",
        )
    )

    store = OutputStore(spark, settings.output_dir)
    suffix = "_selected" if gangs else ""

    def write_sorted_by_gang(name: str, rows: DataFrame, sort_col: str) -> DataFrame:
        sorted_rows = rows.withColumnRenamed("community", "community_id").orderBy(
            "community_id", sort_col
        )
        return store.snapshot(name + suffix, settings.as_of).write(sorted_rows)

    stored_details, *_ = run_concurrently_as_list(
        spark,
        lambda: write_sorted_by_gang("gang_drilldown", device_details, "device_id"),
        lambda: write_sorted_by_gang(
            "gang_drilldown_subgraphs",
            extract_subgraphs(graph.edges, nodes),
            "node_rank",
        ),
        lambda: write_sorted_by_gang(
            "gang_drilldown_activity",
            build_activity_chart(daily_activity, activity_summary),
            "device_rank",
        ),
    )
    return stored_details


def lead_device_trace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace every route-gang flow and watchlist match back to its devices, with their gang and tier.

    Devices missing from the profile are kept, with gang ID -1 and tier ``unscored``.
    """
    rows = prepare_orders(spark.read.parquet(f"{data_dir}/raw_orders.parquet"))
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    scores, membership, route_gangs = run_concurrently_as_list(
        spark,
        lambda: scored_devices(spark, data_dir, settings, profile),
        lambda: load_gang_membership(spark, settings, build_identity_edges(profile)),
        lambda: materialize(route_gang_members(spark, data_dir)),
    )

    route_orders = _get_route_gang_orders(rows, route_gangs)
    watchlist_orders = watchlist_matches(spark, data_dir).withColumns(
        {"lead_kind": F.lit("watchlist"), "lead_name": F.col("entry_no").cast("string")}
    )
    leads = (
        route_orders.unionByName(watchlist_orders.select(route_orders.columns))
        .groupBy("lead_kind", "lead_name", "device_id")
        .agg(
            F.count("*").alias("order_cnt"),
            F.count_if("has_refund").alias("refund_cnt"),
            F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("amount"),
        )
    )
    device_attributes = route_gangs.join(
        get_gang_devices(membership), "device_id", "full"
    ).join(scores, "device_id", "full")
    return (
        lookup(leads, device_attributes, "device_id")
        .select(
            *leads.columns,
            "route_gang",
            "community_id",
            "rule_hit_cnt",
            "vote_anomaly_cnt",
            "risk_level",
        )
        .fillna({"community_id": NO_GANG, "risk_level": UNSCORED})
    )


def _get_route_gang_orders(rows: DataFrame, route_gangs: DataFrame) -> DataFrame:
    """Return route-gang devices' distinct orders that have a route, prefiltering other devices before any shuffle."""
    candidate_orders = bloom_prefilter(
        rows.dropna(subset=["create_time", "dep_city", "arr_city"]),
        route_gangs,
        "device_id",
    )
    return (
        lookup(candidate_orders, route_gangs, "device_id", "left_semi")
        .select(
            F.lit("route").alias("lead_kind"),
            F.concat_ws("→", "dep_city", "arr_city").alias("lead_name"),
            "device_id",
            "order_no",
            "order_amount",
            F.col("refund_apply_time").isNotNull().alias("has_refund"),
        )
        .distinct()
    )
