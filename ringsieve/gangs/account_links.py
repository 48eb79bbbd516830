"""The graph of accounts that share pay tools, IP addresses, mobiles or passenger cards, including high-degree entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.behavior.accounts import account_rows
from ringsieve.operators.components import connected_components
from ringsieve.operators.joins import lookup
from ringsieve.operators.neighborhoods import count_neighbors
from ringsieve.session import spool, run_concurrently_as_list
from ringsieve.settings import DEFAULT_SETTINGS, Period, Settings
from ringsieve.sources.bookings import (
    ENTITY_KEY,
    extract_passenger_entities,
    extract_payment_entities,
    prepare_tickets,
)
from ringsieve.sources.store import OutputStore

# Maps each entity type to the column that counts the accounts linked through it.
LINK_COUNT_COLUMNS = {
    "pay": "pay_tool_link_user_cnt",
    "ip": "ip_link_user_cnt",
    "mobile": "mobile_link_user_cnt",
    "card": "card_link_user_cnt",
}


def account_link_graph(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    window_days: int = 30,
) -> DataFrame:
    """Compute each account's exact number of linked accounts per entity type, and its connected component.

    Covers the orders created in the ``window_days`` before the as-of date, and writes a snapshot for that date.
    """
    order_rows = account_rows(spark.read.parquet(f"{data_dir}/raw_orders.parquet"))
    orders = order_rows.filter(
        Period.before(settings.as_of, window_days, 0).contains("create_time")
    )
    passengers = extract_passenger_entities(
        prepare_tickets(spark.read.parquet(f"{data_dir}/tickets.parquet"))
    )
    entities_by_join_key = {
        "user_order_no": extract_payment_entities(
            spark.read.parquet(f"{data_dir}/payment_accounts.parquet")
        ),
        "order_key": passengers.filter(F.col("entity_type") == "card"),
    }
    edges = orders.unpivot("user_id", ["ip", "mobile"], *ENTITY_KEY)
    for join_key, entities in entities_by_join_key.items():
        edges = edges.unionByName(
            lookup(
                orders.select("user_id", join_key).dropna(), entities, join_key, "inner"
            ).drop(join_key)
        )
    entity = F.concat("entity_type", F.lit("::"), "entity_value").alias("entity")
    edges = spool(edges.select("user_id", "entity_type", entity).distinct())

    link_counts, components = run_concurrently_as_list(
        spark,
        lambda: _count_linked_accounts(edges),
        lambda: _find_account_components(edges),
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    features = link_counts.join(
        lookup(components, component_sizes, "component", "inner"),
        F.col("user_id") == F.col("node"),
        "left",
    )
    features = features.select(
        *link_counts.columns,
        F.coalesce("component", "user_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("account_link_graph", settings.as_of)
        .write(features)
    )


def _count_linked_accounts(edges: DataFrame) -> DataFrame:
    """Compute all four link counts at once by treating each (entity type, account) pair as a separate node."""
    memberships = edges.select(
        F.concat_ws("::", "entity_type", "user_id"), "entity"
    ).toDF("member", "group")
    entity_type, user_id = (F.split("member", "::", 2)[i] for i in range(2))
    neighbor_counts = count_neighbors(memberships).select(
        user_id.alias("user_id"), entity_type.alias("kind"), "neighbor_cnt"
    )
    counts_by_type = (
        neighbor_counts.groupBy("user_id")
        .pivot("kind", list(LINK_COUNT_COLUMNS))
        .sum("neighbor_cnt")
    )
    return counts_by_type.fillna(0).withColumnsRenamed(LINK_COUNT_COLUMNS)


def _find_account_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the linked accounts.

    Each entity is represented by its minimum ``user_id``, which avoids generating all pairs of accounts.
    """
    edges = edges.filter(F.col("entity").isNotNull())
    entity_stats = edges.groupBy("entity").agg(
        F.min("user_id").alias("dst"), F.count("*").alias("accounts")
    )
    account_edges = lookup(
        edges, entity_stats.filter(F.col("accounts") > 1), "entity", "inner"
    )
    return connected_components(account_edges.withColumnRenamed("user_id", "src"))
