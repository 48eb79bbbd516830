"""Identity community reports: rankings, composition, totals, abuse labels, top devices and daily activity.

The helper functions accept any grouping of devices, so the case files reuse them for the detected gangs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.behavior.arbitrage import tagged_devices
from ringsieve.columns import valid_ip
from ringsieve.extracts.profile import load_screened_profile
from ringsieve.gangs.identity import (
    HIGH_RISK_GANG_NODES,
    load_identity_graph,
    community_composition_aggs,
)
from ringsieve.gangs.tags import analyst_tags, community_tags
from ringsieve.operators.components import symmetrize_edges
from ringsieve.operators.joins import lookup, bloom_prefilter
from ringsieve.operators.ordering import (
    add_row_numbers,
    collect_smallest_values,
    top_n_per_group,
)
from ringsieve.scoring.rules import RULES, add_rules_and_labels
from ringsieve.session import materialize
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.bookings import prepare_orders
from ringsieve.sources.schemas import MONEY
from ringsieve.sources.store import OutputStore

GANGS_PER_PAGE = 20
MAX_LISTED_NODES = 500
MAX_SUBGRAPH_NODES = 200
MAX_TOP_DEVICES = 50
MAX_CHART_DEVICES = 150

_COUNT_COLUMNS_TO_SUM = (
    "flight_total_order_cnt",
    "flight_pay_ok_order_cnt",
    "flight_ticket_success_order_cnt",
    "flight_cancel_order_cnt",
    "flight_refund_order_cnt",
    "flight_gq_order_cnt",
    "flight_scalper_cnt",
    "flight_intercept_cnt",
    "flight_new_cnt",
    "flight_voucher_order_cnt",
    "flight_night_order_cnt",
    "flight_weekend_order_cnt",
    "flight_distinct_user_id_cnt",
    "flight_distinct_mobile_cnt",
    "flight_uid_distinct_card_num_cnt",
    "flight_distinct_ip_cnt",
)
_AMOUNT_COLUMNS_TO_SUM = (
    "flight_pay_ok_order_amount",
    "flight_pr_total_pay",
    "flight_refund_amount",
    "flight_voucher_sum",
    "flight_comp_total_amount",
)

# Supported sort keys and their columns, for ranking communities and the devices within a community.
COMMUNITY_RANKINGS = {
    "comp": "flight_comp_total_amount",
    "refund": "flight_refund_amount",
    "order": "flight_total_order_cnt",
    "device": "device_cnt",
    "scalper": "flight_scalper_cnt",
    "intercept": "flight_intercept_cnt",
}
DEVICE_RANKINGS = {
    "pay_tool": "pay_tool_cnt",
    "comp": "comp_amount",
    "refund": "refund_amount",
    "order": "order_cnt",
}


def gang_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    page: int | None = None,
    high_risk_only: bool = False,
) -> DataFrame:
    """Rank identity communities by size, with their composition and first members, and report graph totals.

    Returns all gangs unless filtered by ``page`` (20 gangs per page) or ``high_risk_only``.
    """
    nodes = load_identity_graph(spark, data_dir, settings).nodes
    OutputStore(spark, settings.output_dir).report(
        settings.as_of, {"identity_graph_totals": _compute_graph_totals(nodes)}
    )

    members = nodes.filter(F.col("community").isNotNull())
    sizes = members.groupBy("community").agg(*community_composition_aggs())
    gangs = (
        add_row_numbers(
            sizes, [F.desc("community_size"), "community"], "community_id", start=0
        )
        .withColumn("page_no", F.floor(F.col("community_id") / GANGS_PER_PAGE) + 1)
        .join(
            collect_smallest_values(
                members, ["community"], "node", MAX_LISTED_NODES, "nodes"
            ),
            "community",
        )
        .select("community", "community_id", "page_no", *sizes.columns[1:], "nodes")
    )
    if high_risk_only:
        gangs = gangs.filter(F.col("is_high_risk_gang") == 1)
    return gangs if page is None else gangs.filter(F.col("page_no") == page)


def identity_graph_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the graph's nodes, components and gangs.

    A spike in the size of the largest gang indicates a new placeholder value in the data.
    """
    return _compute_graph_totals(load_identity_graph(spark, data_dir, settings).nodes)


def _compute_graph_totals(nodes: DataFrame) -> DataFrame:
    size = F.col("component_size")
    return (
        nodes.select("component", "community", size)
        .distinct()
        .agg(
            F.sum(size).alias("node_cnt"),
            F.count("*").alias("component_cnt"),
            F.count("community").alias("gang_cnt"),
            F.count_if(size >= HIGH_RISK_GANG_NODES).alias("high_risk_gang_cnt"),
            F.max(F.when(F.col("community").isNotNull(), size)).alias(
                "largest_gang_size"
            ),
        )
        .fillna(0)
    )


def gang_subgraphs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the subgraph of each community's highest-degree nodes for visualization."""
    graph = load_identity_graph(spark, data_dir, settings)
    return extract_subgraphs(
        graph.edges, graph.nodes.withColumnRenamed("component_size", "total_nodes")
    )


def extract_subgraphs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the top 200 nodes per ``community`` by intra-community degree, with their neighbours in that subgraph."""
    members = nodes.filter(F.col("community").isNotNull())
    adjacency = symmetrize_edges(
        edges.select("device_id", "entity_node").toDF("src", "dst")
    ).toDF("node", "neighbor")
    node_keys = ["node", "community"]

    def get_edges_to(targets: DataFrame) -> DataFrame:
        return lookup(
            adjacency,
            targets.select(F.col("node").alias("neighbor"), "community"),
            "neighbor",
            "inner",
        )

    degrees = get_edges_to(members).groupBy(node_keys).agg(F.count("*").alias("degree"))
    order_by = [F.desc("degree"), "node"]
    top_nodes = materialize(
        top_n_per_group(
            members.join(degrees, node_keys),
            ["community"],
            order_by,
            MAX_SUBGRAPH_NODES,
            "node_rank",
        )
    )
    neighbors = (
        get_edges_to(top_nodes)
        .groupBy(node_keys)
        .agg(F.sort_array(F.collect_list("neighbor")).alias("linked"))
    )
    linked_nodes = F.coalesce("linked", F.array()).alias("linked_nodes")
    return top_nodes.join(neighbors, node_keys, "left").select(
        "community",
        "node_rank",
        "node",
        "node_type",
        "degree",
        "total_nodes",
        linked_nodes,
    )


def community_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    by: str = "comp",
) -> DataFrame:
    """Aggregate orders, amounts and rule hits per community so the costliest can be prioritized.

    ``by`` selects the ranking metric: ``comp``, ``refund``, ``order``, ``device``, ``scalper`` or ``intercept``.
    The rank is returned as ``<by>_rank``.
    """
    if by not in COMMUNITY_RANKINGS:
        raise ValueError(
            f"communities are ranked by one of {', '.join(COMMUNITY_RANKINGS)}, not {by!r}"
        )
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    totals = compute_community_totals(
        profile, load_identity_graph(spark, data_dir, settings, profile).communities
    )
    ranked = add_row_numbers(
        totals, [F.desc(COMMUNITY_RANKINGS[by]), "community"], f"{by}_rank"
    )
    return ranked.select("community", f"{by}_rank", *totals.columns[1:])


def compute_community_totals(profile: DataFrame, communities: DataFrame) -> DataFrame:
    """Sum device counts, amounts and rule hits per community, and take the unweighted mean of device rates."""
    return (
        add_rules_and_labels(profile)
        .join(communities, "device_id")
        .groupBy("community")
        .agg(
            F.count("*").alias("device_cnt"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS_TO_SUM),
            *(F.sum(name).cast(MONEY).alias(name) for name in _AMOUNT_COLUMNS_TO_SUM),
            *(F.sum(name).alias(name) for name in [*RULES, "rule_hit_cnt"]),
            F.avg("refund_rate").alias("mean_refund_rate"),
            F.avg("comp_amount_rate").alias("mean_comp_amount_rate"),
            F.avg("flight_avg_refund_pay_interval_sec").alias(
                "mean_refund_interval_sec"
            ),
        )
        .fillna(0)
    )


def community_behavior_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each community with its abuse types and return the supporting metrics and risk tags.

    ``refund_amount`` is null when a community has refund orders but a zero total, since the amount is then missing.
    """
    case_tags = spark.read.parquet(f"{data_dir}/case_tags.parquet")
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    communities = load_identity_graph(spark, data_dir, settings, profile).communities
    device_tags = tagged_devices(spark, data_dir, settings, communities)

    tags = community_tags(
        communities, device_tags, analyst_tags(case_tags, communities)
    )
    is_refund_amount_known = (F.col("flight_refund_amount") != 0) | (
        F.col("flight_refund_order_cnt") == 0
    )
    return (
        with_abuse_labels(compute_community_totals(profile, communities))
        .join(tags, "community")
        .select(
            "community",
            "labels",
            "users_per_device",
            "cards_per_device",
            "multi_account_share",
            "scalper_share",
            "voucher_share",
            "mean_refund_rate",
            "mean_comp_amount_rate",
            F.when(is_refund_amount_known, F.col("flight_refund_amount")).alias(
                "refund_amount"
            ),
            "risk_tags",
        )
    )


def with_abuse_labels(totals: DataFrame) -> DataFrame:
    """Add five ratio columns and all matching abuse ``labels`` to the output of :func:`compute_community_totals`."""

    def exceeds(name: str, threshold: float) -> Column:
        return F.round(name, 9) > threshold

    paid_amount = F.greatest("flight_pay_ok_order_amount", F.lit(0)).cast("double")
    ratios = {
        "users_per_device": F.col("flight_distinct_user_id_cnt") / F.col("device_cnt"),
        "cards_per_device": F.col("flight_uid_distinct_card_num_cnt")
        / F.col("device_cnt"),
        "multi_account_share": F.col("is_multi_account") / F.col("device_cnt"),
        "scalper_share": F.try_divide("flight_scalper_cnt", "flight_total_order_cnt"),
        "voucher_share": F.try_divide("flight_voucher_sum", paid_amount),
    }
    has_many_identities = exceeds("users_per_device", 3) | exceeds(
        "cards_per_device", 10
    )
    has_high_comp_and_refund_rates = exceeds("mean_comp_amount_rate", 0.1) & exceeds(
        "mean_refund_rate", 0.3
    )
    labels = F.array(
        F.when(
            has_many_identities & exceeds("multi_account_share", 0.3), "identity_pool"
        ),
        F.when(exceeds("scalper_share", 0.5), "scalping"),
        F.when(
            exceeds("mean_comp_amount_rate", 0.3) | has_high_comp_and_refund_rates,
            "compensation_fraud",
        ),
        F.when(exceeds("voucher_share", 0.05), "voucher_abuse"),
    )
    return (
        totals.withColumns(ratios)
        .withColumn("labels", F.array_compact(labels))
        .withColumn(
            "labels",
            F.when(F.size("labels") > 0, F.col("labels")).otherwise(
                F.lit(["unclassified"])
            ),
        )
    )


def community_top_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 50 devices per community for each sort key: pay tools, compensation, refunds and orders."""
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    communities = load_identity_graph(spark, data_dir, settings, profile).communities

    device_metrics = add_rules_and_labels(profile).select(
        "device_id",
        F.col("flight_distinct_pay_tool_cnt").alias("pay_tool_cnt"),
        F.col("flight_comp_total_amount").alias("comp_amount"),
        F.col("flight_refund_amount").alias("refund_amount"),
        F.col("flight_total_order_cnt").alias("order_cnt"),
        "rule_hit_cnt",
    )
    unpivoted_metrics = (
        device_metrics.join(communities, "device_id")
        .withColumns(
            {
                key: F.col(name).cast("decimal(22,2)")
                for key, name in DEVICE_RANKINGS.items()
            }
        )
        .unpivot(
            [*device_metrics.columns, "community"],
            list(DEVICE_RANKINGS),
            "sort_key",
            "value",
        )
    )
    order_by = [F.desc_nulls_last("value"), "device_id"]
    return (
        top_n_per_group(
            unpivoted_metrics,
            ["community", "sort_key"],
            order_by,
            MAX_TOP_DEVICES,
            "device_rank",
        )
        .join(
            communities.groupBy("community").agg(F.count("*").alias("device_cnt")),
            "community",
        )
        .select(
            "community",
            "sort_key",
            "device_rank",
            "device_id",
            "device_cnt",
            *device_metrics.columns[1:],
        )
    )


def activity_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily order counts for each community's most active devices, to reveal coordinated activity."""
    raw_orders = spark.read.parquet(f"{data_dir}/raw_orders.parquet")
    return build_activity_chart(
        *aggregate_device_activity(
            raw_orders, load_identity_graph(spark, data_dir, settings).communities
        )
    )


def aggregate_device_activity(
    raw_orders: DataFrame, communities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate the orders of the given devices, excluding those with a null ``create_time``.

    Returns two DataFrames: counts per device and date, and totals per device with its most frequent IP address.
    """
    prefiltered_orders = bloom_prefilter(
        prepare_orders(raw_orders).filter(F.col("create_time").isNotNull()),
        communities,
        "device_id",
    )
    orders = prefiltered_orders.select(
        "order_no",
        "device_id",
        F.col("create_time").cast("date").alias("order_date"),
        valid_ip("ip").alias("ip"),
        F.col("refund_apply_time").isNotNull().alias("has_refund"),
    )
    daily_ip_counts = materialize(
        lookup(orders, communities, "device_id", "inner")
        .distinct()
        .groupBy("community", "device_id", "order_date", "ip")
        .agg(F.count("*").alias("n"), F.bool_or("has_refund").alias("has_refund"))
    )
    daily_counts = daily_ip_counts.groupBy("community", "device_id", "order_date").agg(
        F.sum("n").alias("order_cnt"), F.bool_or("has_refund").alias("has_refund")
    )
    ip_sort_key = F.struct(F.col("ip").isNull(), -F.col("n"), "ip")
    device_totals = (
        daily_ip_counts.groupBy("community", "device_id", "ip")
        .agg(F.sum("n").alias("n"))
        .groupBy("community", "device_id")
        .agg(F.sum("n").alias("orders"), F.min_by("ip", ip_sort_key).alias("main_ip"))
    )
    return daily_counts, device_totals


def build_activity_chart(days: DataFrame, device_totals: DataFrame) -> DataFrame:
    """Return the daily activity of each community's top 150 devices by order count.

    Takes the two outputs of :func:`aggregate_device_activity`.
    """
    members = device_totals.filter(F.col("community").isNotNull())
    top_devices = top_n_per_group(
        members,
        ["community"],
        [F.desc("orders"), "device_id"],
        MAX_CHART_DEVICES,
        "device_rank",
    )
    return top_devices.join(days.drop("community"), "device_id").select(
        "community",
        "device_id",
        "device_rank",
        "order_date",
        "order_cnt",
        "has_refund",
        "main_ip",
    )
