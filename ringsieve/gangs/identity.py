"""Build the identity graph, which links devices to their accounts, pay tools, passenger cards and mobiles.

*Communities* are its connected components and are deterministic. *Gangs* are its modularity communities,
which, unlike components, do not merge two fraud rings linked only by a single placeholder mobile number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import RISK_TIERS, cleaned
from ringsieve.extracts.profile import IDENTITY_LIST_COLUMNS, load_screened_profile
from ringsieve.operators.components import connected_components
from ringsieve.operators.joins import lookup
from ringsieve.operators.modularity import modularity_communities
from ringsieve.operators.ordering import add_row_numbers
from ringsieve.session import materialize
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.store import OutputStore

MIN_COMMUNITY_NODES = 3
HIGH_RISK_GANG_NODES = 10

# Risk tiers included in the graph for each scope; "all" applies no tier filter.
TIERS_BY_SCOPE = {"high": ["high"], "medium_high": ["high", "medium"], "all": None}

# Name of the count column for each node type.
NODE_COUNT_COLUMNS = {
    "device": "device_cnt",
    "user": "user_cnt",
    "pay": "pay_cnt",
    "card": "card_cnt",
    "mobile": "mob_cnt",
}


@dataclass(frozen=True)
class IdentityGraph:
    """Edges from :func:`identity_edges` and nodes from :func:`identity_components`, including ``component``."""

    edges: DataFrame
    nodes: DataFrame

    @property
    def communities(self) -> DataFrame:
        """Return ``device_id`` and ``community`` for the devices that belong to a community."""
        devices = self.nodes.filter(
            (F.col("node_type") == "device") & F.col("community").isNotNull()
        )
        return devices.select(F.col("node").alias("device_id"), "community")


def identity_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link each profiled device to its accounts, pay tools, passenger cards and passenger mobiles."""
    return build_identity_edges(load_screened_profile(spark, data_dir, settings))


def identity_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group devices and identities into deterministic communities by connected component, and write the graph."""
    store = OutputStore(spark, settings.output_dir)
    edges = store.snapshot("identity_edges", settings.as_of).write(
        identity_edges(spark, data_dir, settings)
    )
    return (
        store.snapshot("identity_components", settings.as_of)
        .write(find_components(edges))
        .drop("component")
    )


def identity_gang_detection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    scope: str = "all",
    tiers: DataFrame | None = None,
) -> DataFrame:
    """Detect gangs as modularity communities of the identity graph; write the edges, members and gang list.

    ``scope`` is ``all``, ``medium_high`` or ``high``. The last two read ``risk_level`` from ``tiers`` or, by default,
    from the latest stored scores, and suffix their output names with the scope. When tiers are provided or loaded,
    the gang list includes each gang's device count per tier.
    """
    if scope not in TIERS_BY_SCOPE:
        raise ValueError(
            f"scope must be one of {', '.join(TIERS_BY_SCOPE)}, not {scope!r}"
        )
    store = OutputStore(spark, settings.output_dir)
    suffix = "" if scope == "all" else f"_{scope}"
    profile = load_screened_profile(spark, data_dir, settings)
    if TIERS_BY_SCOPE[scope]:
        tiers = (
            store.latest("device_risk_scoring", settings.as_of).read()
            if tiers is None
            else tiers
        )
        profile = profile.join(
            tiers.filter(F.col("risk_level").isin(TIERS_BY_SCOPE[scope])),
            "device_id",
            "left_semi",
        )

    edges = store.snapshot(f"identity_edges{suffix}", settings.as_of).write(
        build_identity_edges(profile)
    )
    membership = detect_gangs(edges, seed=settings.seed)
    membership = store.snapshot(
        f"identity_gang_detection{suffix}", settings.as_of
    ).write(membership)

    members = membership.filter(F.col("community_id").isNotNull())
    agg_exprs = community_composition_aggs()
    if tiers is not None:
        device_tiers = tiers.select(
            F.lit("device").alias("node_type"),
            F.col("device_id").alias("node"),
            "risk_level",
        )
        members = members.join(device_tiers, ["node_type", "node"], "left")
        high_share = F.count_if(F.col("risk_level") == "high") / F.count_if(
            F.col("node_type") == "device"
        )
        agg_exprs += [
            F.count_if(F.col("risk_level") == tier).alias(f"{tier}_device_cnt")
            for tier in RISK_TIERS
        ]
        agg_exprs.append(high_share.alias("risk_device_rate"))
    store.snapshot(f"identity_gang_list{suffix}", settings.as_of).write(
        members.groupBy("community_id").agg(*agg_exprs)
    )
    return membership


def load_identity_graph(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    profile: DataFrame | None = None,
) -> IdentityGraph:
    """Read the stored graph if ``from_stored`` is set; otherwise build it, reusing ``profile`` if provided."""
    if settings.from_stored:
        store = OutputStore(spark, settings.output_dir)
        edges, nodes = (
            store.snapshot(name, settings.as_of)
            for name in ("identity_edges", "identity_components")
        )
        return IdentityGraph(edges.read(), nodes.read())
    edges = materialize(
        build_identity_edges(
            load_screened_profile(spark, data_dir, settings)
            if profile is None
            else profile
        )
    )
    return IdentityGraph(edges, materialize(find_components(edges)))


def load_gang_membership(
    spark: SparkSession, settings: Settings, edges: DataFrame
) -> DataFrame:
    """Read the stored gangs, preserving their IDs, if ``from_stored`` is set; otherwise detect them in ``edges``."""
    if settings.from_stored:
        return (
            OutputStore(spark, settings.output_dir)
            .snapshot("identity_gang_detection", settings.as_of)
            .read()
        )
    return materialize(detect_gangs(edges, seed=settings.seed))


def get_gang_devices(membership: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``community_id`` for the devices that belong to a gang."""
    devices = membership.filter(
        (F.col("node_type") == "device") & F.col("community_id").isNotNull()
    )
    return devices.select(F.col("node").alias("device_id"), "community_id")


def build_identity_edges(profile: DataFrame) -> DataFrame:
    """Build one edge per device and normalized identity; ``weight`` counts the raw values that normalize to it."""
    return (
        profile.select(
            "device_id",
            *(
                F.col(column).alias(entity_type)
                for entity_type, column in IDENTITY_LIST_COLUMNS.items()
            ),
        )
        .unpivot("device_id", list(IDENTITY_LIST_COLUMNS), "entity_type", "spellings")
        .withColumn("spelling", F.explode("spellings"))
        .withColumn("entity_value", cleaned("spelling"))
        .filter(F.col("entity_value").isNotNull())
        .withColumn("entity_node", F.concat_ws("::", "entity_type", "entity_value"))
        .groupBy("device_id", "entity_node", "entity_type", "entity_value")
        .agg(F.count("*").alias("weight"))
    )


def find_components(edges: DataFrame) -> DataFrame:
    """Label every node with its ``component`` (the minimum device ID in it) and ``component_size``.

    ``community`` is the component if it has at least three nodes, else null. Each identity is represented by its
    minimum device ID, so connected components runs only on device-to-device edges, at most one per input edge.
    """
    identities = materialize(
        edges.groupBy("entity_type", "entity_node").agg(
            F.min("device_id").alias("anchor"), (F.count("*") > 1).alias("is_shared")
        )
    )
    device_edges = (
        lookup(
            edges,
            identities.filter(F.col("is_shared")).select("entity_node", "anchor"),
            "entity_node",
            "inner",
        )
        .filter(F.col("device_id") != F.col("anchor"))
        .select(F.col("device_id").alias("src"), F.col("anchor").alias("dst"))
    )
    nodes = (
        edges.select(F.lit("device"), "device_id", "device_id")
        .toDF("node_type", "node", "anchor")
        .distinct()
        .union(identities.select("entity_type", "entity_node", "anchor"))
    )
    labeled_nodes = lookup(
        nodes, connected_components(device_edges).toDF("anchor", "component"), "anchor"
    )
    labeled_nodes = labeled_nodes.withColumn(
        "component", F.coalesce("component", "anchor")
    )
    sizes = labeled_nodes.groupBy("component").agg(F.count("*").alias("component_size"))
    community = F.when(
        F.col("component_size") >= MIN_COMMUNITY_NODES, F.col("component")
    ).alias("community")
    return lookup(labeled_nodes, sizes, "component").select(
        "node_type", "node", community, "component_size", "component"
    )


def detect_gangs(
    edges: DataFrame, resolution: float = 1.0, seed: int = 42
) -> DataFrame:
    """Assign nodes to gangs of three or more nodes, numbered from 0 by descending size, then minimum device ID."""
    graph = edges.select(
        F.concat(F.lit("device::"), "device_id"), "entity_node", "weight"
    ).toDF("src", "dst", "weight")
    nodes = modularity_communities(graph, resolution, seed).select(
        F.substring_index("node", "::", 1).alias("node_type"),
        F.regexp_replace("node", r"\Adevice::", "").alias("node"),
        "community",
    )
    min_device_id = F.min(F.when(F.col("node_type") == "device", F.col("node")))
    gangs = (
        nodes.groupBy("community")
        .agg(F.count("*").alias("community_size"), min_device_id.alias("first_device"))
        .filter(F.col("community_size") >= MIN_COMMUNITY_NODES)
    )
    numbered_gangs = add_row_numbers(
        gangs, [F.desc("community_size"), "first_device"], "community_id", start=0
    )
    is_high_risk = (
        F.when(F.col("community_size") >= HIGH_RISK_GANG_NODES, 1)
        .otherwise(0)
        .alias("is_high_risk_gang")
    )
    return lookup(nodes, numbered_gangs, "community").select(
        "node_type", "node", "community_id", "community_size", is_high_risk
    )


def community_composition_aggs() -> list[Column]:
    """Return aggregate expressions for a community's size, node counts by type and high-risk flag."""
    return [
        F.count("*").alias("community_size"),
        *(
            F.count_if(F.col("node_type") == node_type).alias(count_col)
            for node_type, count_col in NODE_COUNT_COLUMNS.items()
        ),
        (F.count("*") >= HIGH_RISK_GANG_NODES).cast("int").alias("is_high_risk_gang"),
    ]
