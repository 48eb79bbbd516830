"""Community detection on a single graph of all devices, identities and IP addresses across business lines.

The identity graph contains only prescreened flight devices, so it misses rings that place few orders per device or
spread them over hotels and tours. This graph includes every device and hub node, and relies on modularity alone to
keep hubs such as gateway IPs from merging unrelated communities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.extracts.exchange import ingest_line_files
from ringsieve.gangs.identity import MIN_COMMUNITY_NODES, NODE_COUNT_COLUMNS
from ringsieve.operators.joins import lookup
from ringsieve.operators.modularity import modularity_communities
from ringsieve.session import spool
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, Settings
from ringsieve.sources.bookings import (
    ENTITY_KEY,
    extract_order_entities,
    prepare_orders,
    extract_payment_entities,
    prepare_tickets,
)
from ringsieve.sources.store import OutputStore

# Convergence tolerance: no remaining node move or community merge may increase modularity by more than this.
MISPLACEMENT = 1e-9

_NODE_COUNT_COLUMNS = NODE_COUNT_COLUMNS | {"ip": "ip_cnt"}


def cross_line_gang_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect gangs that span business lines or are missed by the prescreen; write the edges, members and gang list.

    Each node gets its ``community``, labelled by its minimum device ID, and the ``biz_lines`` in which that
    community's devices are active.
    """
    store = OutputStore(spark, settings.output_dir)
    edges = store.snapshot("cross_line_edges", settings.as_of).write(
        cross_line_edges(spark, data_dir, settings)
    )
    graph = edges.select(
        F.concat(F.lit("device::"), "device_id"),
        F.concat_ws("::", *ENTITY_KEY),
        "weight",
    )
    assignments = modularity_communities(
        graph.toDF("src", "dst", "weight"), seed=settings.seed, tolerance=MISPLACEMENT
    )
    node_type, node = (F.split("node", "::", 2)[i] for i in range(2))
    nodes = assignments.select(node_type, node, "community").toDF(
        "node_type", "node", "home"
    )

    device_lines = edges.select(
        F.lit("device"), "device_id", F.explode("biz_lines")
    ).toDF("node_type", "node", "line")
    community_labels = (
        nodes.join(device_lines.distinct(), ["node_type", "node"])
        .groupBy("home")
        .agg(
            F.min("node").alias("community"),
            F.sort_array(F.collect_set("line")).alias("biz_lines"),
        )
    )
    count_aggs = [
        F.count_if(F.col("node_type") == kind).alias(name)
        for kind, name in _NODE_COUNT_COLUMNS.items()
    ]
    communities = spool(
        community_labels.join(
            nodes.groupBy("home").agg(
                F.count("*").alias("community_size"), *count_aggs
            ),
            "home",
        )
    )

    gangs = communities.filter(F.col("community_size") >= MIN_COMMUNITY_NODES).drop(
        "home"
    )
    gangs = gangs.withColumn("is_cross_line", F.size("biz_lines") > 1).orderBy(
        F.desc("community_size"), "community"
    )
    store.snapshot("cross_line_gang_list", settings.as_of).write(gangs)
    members = lookup(nodes, communities, "home").select(
        "node_type", "node", "community", "community_size", "biz_lines"
    )
    return store.snapshot("cross_line_gang_detection", settings.as_of).write(members)


def cross_line_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link every device of any business line to its accounts, IP addresses, pay tools, passenger cards and mobiles.

    ``weight`` counts the current-period flight orders and the rows of the other lines' files that produce the edge.
    """
    order_rows = prepare_orders(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), settings.period(CURRENT)
    )
    orders = spool(
        order_rows.select(
            "order_no", "order_key", "user_order_no", "device_id", "user_id", "ip"
        ).distinct()
    )
    tickets = prepare_tickets(spark.read.parquet(f"{data_dir}/tickets.parquet"))
    payment_entities = extract_payment_entities(
        spark.read.parquet(f"{data_dir}/payment_accounts.parquet")
    )
    payment_edges = lookup(
        orders.select("device_id", "user_order_no").dropna(),
        payment_entities,
        "user_order_no",
        "inner",
    )
    flight_edges = extract_order_entities(orders, tickets, "device_id").unionByName(
        payment_edges.drop("user_order_no")
    )

    other_line_edges = (
        ingest_line_files(spark.read.parquet(f"{data_dir}/line_exports.parquet"))
        .withColumnsRenamed({"user_ids": "user", "pay_tools": "pay"})
        .unpivot(["device_id", "biz_line"], ["user", "pay"], *ENTITY_KEY)
        .withColumn("entity_value", F.explode(F.array_distinct("entity_value")))
    )
    return (
        flight_edges.withColumn("biz_line", F.lit("flight"))
        .unionByName(other_line_edges)
        .groupBy("device_id", *ENTITY_KEY)
        .agg(
            F.count("*").alias("weight"),
            F.sort_array(F.collect_set("biz_line")).alias("biz_lines"),
        )
    )
