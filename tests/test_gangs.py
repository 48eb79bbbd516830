"""Tests for gang jobs that have no reference SQL, and for the persisted outputs of the other gang jobs."""

from datetime import date

import pytest
from pyspark.sql import Row

from ringsieve.gangs import evolution, identity
from ringsieve.investigation import lookups
from ringsieve.sources.store import OutputStore
from tests.graphs import (
    all_simple_paths,
    assert_connected,
    greedy_modularity_communities,
    modularity,
)
from tests.support import (
    run_reference_sql,
    collect_validated,
    make_df,
    reference_components,
    collect_by_key,
    group_by_label,
    make_ring_tables,
)


def add_remaining_components(edges, communities):
    """Return the communities plus the connected components of the unassigned nodes."""
    assigned = set().union(*communities)
    unassigned = {node for edge in edges for node in edge[:2]} - assigned
    return set(communities) | reference_components(
        [edge for edge in edges if unassigned.issuperset(edge[:2])], unassigned
    )


def test_identity_gangs_are_connected_numbered_by_size_and_have_high_modularity(
    spark, rough_dir, settings
):
    edges = [
        (row["device_id"], row["entity_node"], row["weight"])
        for row in run_reference_sql(rough_dir, "identity_edges")
    ]
    nodes = collect_by_key(
        collect_validated(
            "identity_gang_detection",
            identity.identity_gang_detection(spark, rough_dir, settings),
        ),
        "node",
    )
    gangs = group_by_label(
        (node, row["community_id"])
        for node, row in nodes.items()
        if row["community_id"] is not None
    )
    communities = add_remaining_components(edges, gangs)

    assert nodes.keys() == {node for edge in edges for node in edge[:2]}
    assert_connected(edges, communities)
    assert (
        modularity(edges, communities)
        >= modularity(edges, greedy_modularity_communities(edges)) - 0.003
    )
    assert modularity(edges, communities) >= modularity(
        edges, reference_components(edges)
    )
    for community_id, gang in enumerate(
        sorted(
            gangs, key=lambda gang: (-len(gang), min(n for n in gang if "::" not in n))
        )
    ):
        assert len(gang) >= 3
        assert {tuple(nodes[node].values())[2:] for node in gang} == {
            (community_id, len(gang), int(len(gang) >= 10))
        }
    assert OutputStore(spark, settings.output_dir).latest(
        "identity_gang_list"
    ).read().count() == len(gangs)


def test_scoped_run_filters_devices_without_overwriting_full_run_outputs(
    spark, warehouse, settings
):
    warehouse_dir = warehouse(**make_ring_tables({"a": "xy", "b": "xy", "c": "xy"}))
    store = OutputStore(spark, settings.output_dir)
    tiers_df = make_df(
        spark,
        [("a", "high"), ("b", "medium"), ("c", "normal")],
        "device_id string, risk_level string",
    )

    identity.identity_gang_detection(spark, warehouse_dir, settings)
    full_run_gangs = store.latest("identity_gang_list").read().collect()
    members_df = identity.identity_gang_detection(
        spark, warehouse_dir, settings, scope="high", tiers=tiers_df
    )
    gang = store.latest("identity_gang_list_high").read().first()

    assert sorted(row.node for row in members_df.collect()) == [
        "a",
        "card::x",
        "card::y",
    ]
    assert (gang.device_cnt, gang.card_cnt, gang.risk_device_rate) == (1, 2, 1.0)
    assert identity.identity_gang_detection(
        spark, warehouse_dir, settings, scope="medium_high", tiers=tiers_df.limit(0)
    ).isEmpty()
    assert [
        store.latest(name).read().count()
        for name in ("identity_edges", "identity_gang_detection")
    ] == [6, 5]
    assert store.latest("identity_gang_list").read().collect() == full_run_gangs


def test_path_lookups_resolve_user_input_and_report_every_outcome(spark, warehouse):
    cards_by_device = {
        "a": "12h",
        "b": "23h",
        "c": "34h",
        "d": "41",
        "far": "xy",
        "tiny": "z",
    }
    endpoint_pairs = [
        ("a", "c"),
        (" 4　", "card::2"),
        ("a", "a"),
        ("a", "far"),
        ("a", "tiny"),
        ("a", None),
        ("a", "c"),
    ]
    requests = [
        {
            "request_id": request_id,
            "request_kind": "path",
            "value_a": a,
            "value_b": b,
        }
        for request_id, (a, b) in enumerate(endpoint_pairs)
    ]
    warehouse_dir = warehouse(
        **make_ring_tables(cards_by_device), lookup_requests=requests
    )
    edges = [
        (device, f"card::{card}")
        for device, cards in cards_by_device.items()
        for card in cards
    ]

    shortest_paths = (
        lookups.shortest_paths(spark, warehouse_dir).orderBy("request_id").collect()
    )
    simple_paths = [
        Row(**row)
        for row in collect_validated(
            "simple_paths",
            lookups.simple_paths(spark, warehouse_dir).orderBy("path_no"),
        )
    ]

    expected_outcomes = [
        "found",
        "found",
        "same_node",
        "different_community",
        "not_found",
        "unknown_node",
        "found",
    ]
    assert [row.outcome for row in shortest_paths] == expected_outcomes
    assert shortest_paths[1].node_types == ["card", "device", "card", "device", "card"]
    for row in shortest_paths:
        expected_paths = all_simple_paths(edges, row.node_a, row.node_b, 16)[:5]
        assert [
            path.path_nodes
            for path in simple_paths
            if path.request_id == row.request_id
        ] == expected_paths
        assert row.path_nodes == (expected_paths[0] if expected_paths else None)


def test_invalid_option_values_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="continued"):
        evolution.gang_transitions(spark, warehouse(), transition="vanished")
    with pytest.raises(ValueError, match="medium_high"):
        identity.identity_gang_detection(spark, warehouse(), scope="low")
