"""Batch lookups of specific devices and identities for investigators. Each job handles all requests of one kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import WHITESPACE_CHARS
from ringsieve.extracts.orders import order_detail
from ringsieve.extracts.profile import load_screened_profile
from ringsieve.gangs.identity import IdentityGraph, load_identity_graph
from ringsieve.operators.components import symmetrize_edges
from ringsieve.operators.joins import lookup
from ringsieve.operators.ordering import rank_within_groups, collect_smallest_values
from ringsieve.operators.paths import k_shortest_paths
from ringsieve.session import materialize
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Settings

MAX_LISTED_NEIGHBORS = 50
ORDERS_PER_PAGE = 50
MAX_LISTED_PASSENGERS = 5

# Maps each identity type to its output column. Unprefixed values are resolved against the types in this order.
IDENTITY_COLUMNS = {
    "user": "user_ids",
    "pay": "pay_tools",
    "card": "cards",
    "mobile": "mobiles",
}


def shortest_paths(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    max_hops: int = 21,
) -> DataFrame:
    """Return the shortest path between each requested pair of devices or identities, or the reason none was found."""
    requests = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").filter(
        F.col("request_kind") == "path"
    )
    graph = load_identity_graph(spark, data_dir, settings)

    # Devices and identities alternate along a path, and identity node names are prefixed with their type.
    def infer_node_type(node: Column, index: Column) -> Column:
        is_device = (index % 2 == 0) == (F.col("a.node_type") == "device")
        return F.when(is_device, "device").otherwise(F.substring_index(node, "::", 1))

    outcome = (
        F.when(F.col("source").isNull() | F.col("target").isNull(), "unknown_node")
        .when(F.col("source") == F.col("target"), "same_node")
        .when(F.col("a.community") != F.col("b.community"), "different_community")
        .when(F.col("path").isNotNull(), "found")
        .otherwise("not_found")
    )
    return _with_paths(requests, graph, 1, max_hops).select(
        "request_id",
        F.col("source").alias("node_a"),
        F.col("target").alias("node_b"),
        outcome.alias("outcome"),
        (F.array_size("path") - 1).alias("hop_cnt"),
        F.col("path").alias("path_nodes"),
        F.transform("path", infer_node_type).alias("node_types"),
    )


def simple_paths(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    max_paths: int = 5,
    max_hops: int = 16,
) -> DataFrame:
    """Return up to ``max_paths`` simple paths per request; multiple independent paths are rarely a coincidence."""
    requests = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").filter(
        F.col("request_kind") == "path"
    )
    return (
        _with_paths(
            requests,
            load_identity_graph(spark, data_dir, settings),
            max_paths,
            max_hops,
        )
        .filter(F.col("path").isNotNull())
        .select(
            "request_id",
            "path_no",
            (F.size("path") - 1).alias("hop_cnt"),
            F.col("path").alias("path_nodes"),
        )
    )


def _with_paths(
    requests: DataFrame, graph: IdentityGraph, max_paths: int, max_hops: int
) -> DataFrame:
    """Resolve each request's endpoints and join its paths. Requests with the same endpoints share one search."""
    resolved = _resolve_values(requests, graph.nodes).withColumns(
        {"source": F.col("a.node"), "target": F.col("b.node")}
    )
    path_queries = resolved.filter(F.col("a.component") == F.col("b.component")).select(
        "a.component", "source", "target"
    )
    device_components = graph.nodes.filter(F.col("node_type") == "device").select(
        F.col("node").alias("src"), "component"
    )
    edges = (
        graph.edges.select("device_id", "entity_node")
        .toDF("src", "dst")
        .join(device_components, "src")
    )
    paths = k_shortest_paths(edges, path_queries, max_paths, max_hops)
    return lookup(resolved, paths, ["source", "target"], spread_by="request_id")


def _resolve_values(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve each request's ``value_a`` and ``value_b`` to rows of ``nodes``, returned as structs ``a`` and ``b``.

    Values are trimmed. An exact match on the node name takes precedence, followed by each identity type in order.
    """
    prefixes = F.lit(
        ["", *(f"{identity_type}::" for identity_type in IDENTITY_COLUMNS)]
    )
    candidates = (
        requests.unpivot("request_id", ["value_a", "value_b"], "side", "value")
        .select("*", F.posexplode(prefixes).alias("preference", "prefix"))
        .withColumn(
            "node", F.concat("prefix", F.btrim("value", F.lit(WHITESPACE_CHARS)))
        )
    )

    def select_best_match(side: str) -> Column:
        is_match = (F.col("side") == f"value_{side}") & F.col("found").isNotNull()
        return F.min_by("found", F.when(is_match, F.col("preference"))).alias(side)

    joined = lookup(
        candidates,
        nodes.select("node", F.struct("*").alias("found")),
        "node",
        spread_by="request_id",
    )
    return materialize(
        joined.groupBy("request_id").agg(select_best_match("a"), select_best_match("b"))
    )


def node_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up each requested value in the identity graph and return its community, degree and first neighbours."""
    requests = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").filter(
        F.col("request_kind") == "node"
    )
    graph = load_identity_graph(spark, data_dir, settings)

    resolved = _resolve_values(requests, graph.nodes).select(
        "request_id", "a.node", "a.node_type", "a.community"
    )
    adjacency = symmetrize_edges(
        graph.edges.select("device_id", "entity_node").toDF("src", "dst")
    ).toDF("node", "neighbor")
    incident_edges = lookup(
        adjacency, resolved.select("node").distinct(), "node", "left_semi"
    )
    neighbor_summary = (
        incident_edges.groupBy("node")
        .agg(F.count("*").alias("degree"))
        .join(
            collect_smallest_values(
                incident_edges, ["node"], "neighbor", MAX_LISTED_NEIGHBORS, "neighbors"
            ),
            "node",
        )
    )
    return lookup(resolved, neighbor_summary, "node", spread_by="request_id").select(
        "request_id",
        F.col("node").isNotNull().alias("is_found"),
        "node",
        "node_type",
        "community",
        "degree",
        "neighbors",
    )


def device_identity_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the community and linked identities of each requested device that belongs to a community."""
    requests = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").filter(
        F.col("request_kind") == "device"
    )
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    graph = load_identity_graph(spark, data_dir, settings, profile)

    requested_devices = requests.select(
        "request_id", F.col("value_a").alias("device_id")
    )
    identity_aggs = [
        F.sort_array(
            F.collect_list(
                F.when(F.col("entity_type") == identity_type, F.col("entity_value"))
            )
        ).alias(name)
        for identity_type, name in IDENTITY_COLUMNS.items()
    ]
    identities = (
        graph.edges.join(requested_devices.select("device_id").distinct(), "device_id")
        .groupBy("device_id")
        .agg(*identity_aggs)
    )
    counts = profile.select(
        "device_id",
        F.col("flight_distinct_user_id_cnt").alias("user_cnt"),
        F.col("flight_distinct_pay_tool_cnt").alias("pay_tool_cnt"),
        F.col("flight_uid_distinct_card_num_cnt").alias("card_cnt"),
    )
    devices = graph.communities.join(identities, "device_id").join(counts, "device_id")
    return lookup(requested_devices, devices, "device_id", "inner").select(
        "request_id", *devices.columns
    )


def device_order_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the requested page of each device's order history, oldest first, for the current or previous period.

    Requests default to the first page of the current period.
    """
    requests = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").filter(
        F.col("request_kind") == "device"
    )
    page_requests = requests.select(
        "request_id",
        F.col("value_a").alias("device_id"),
        F.when(F.col("period_name") == PREVIOUS, PREVIOUS)
        .otherwise(CURRENT)
        .alias("period_name"),
        F.greatest("page_no", F.lit(1)).alias("page_no"),
    )

    def load_order_history(period_name: str) -> DataFrame:
        requested_devices = (
            page_requests.filter(F.col("period_name") == period_name)
            .select("device_id")
            .distinct()
        )
        return order_detail(
            spark,
            data_dir,
            settings.period(period_name),
            period_name,
            requested_devices,
        )

    group_keys = ["device_id", "period_name"]
    orders = (
        load_order_history(PREVIOUS)
        .unionByName(load_order_history(CURRENT))
        .filter(F.col("create_time").isNotNull())
        .select(
            *group_keys,
            "order_no",
            "create_time",
            "pay_time",
            "refund_apply_time",
            "status",
            "order_amount",
            "refund_amount",
            "total_amount",
            "ip",
            "dep_city",
            "arr_city",
            "user_id",
            "pay_tool_id",
            F.slice("card_nums", 1, MAX_LISTED_PASSENGERS).alias("card_nums"),
            F.slice("mobiles", 1, MAX_LISTED_PASSENGERS).alias("mobiles"),
        )
    )
    ranked = rank_within_groups(
        orders, group_keys, ["create_time", "order_no"], "order_rank", "total_orders"
    )
    paginated = ranked.withColumn(
        "page_no", F.ceil(F.col("order_rank") / ORDERS_PER_PAGE).cast("int")
    )
    requested_orders = lookup(
        page_requests, paginated, [*group_keys, "page_no"], "inner"
    )
    return requested_orders.select(
        "request_id", "order_rank", "total_orders", *orders.columns
    ).drop("period_name")
