"""Tests for gang detection across business lines: on the sample data, no node move or merge improves modularity."""

from collections import defaultdict

from ringsieve.gangs.cross_line import cross_line_gang_detection
from ringsieve.sources.store import OutputStore
from tests.graphs import (
    assert_connected,
    max_modularity_gain,
    greedy_modularity_communities,
    modularity,
)
from tests.support import (
    run_reference_sql,
    collect_validated,
    collect_by_key,
    group_by_label,
)


def test_communities_are_connected_locally_optimal_and_summarized_by_their_devices(
    spark, sample_dir, settings
):
    rows = collect_validated(
        "cross_line_gang_detection",
        cross_line_gang_detection(spark, sample_dir, settings),
    )
    edge_rows = run_reference_sql(sample_dir, "cross_line_edges")
    edges = [
        (
            ("device", row["device_id"]),
            (row["entity_type"], row["entity_value"]),
            row["weight"],
        )
        for row in edge_rows
    ]
    community_by_node = {
        (row["node_type"], row["node"]): row["community"] for row in rows
    }
    communities = group_by_label(community_by_node.items())

    assert community_by_node.keys() == {node for edge in edges for node in edge[:2]}
    assert_connected(edges, communities)
    assert max_modularity_gain(edges, communities) <= 1e-9
    assert (
        modularity(edges, communities)
        >= modularity(edges, greedy_modularity_communities(edges)) - 0.003
    )

    lines_by_community = defaultdict(set)
    for edge_row in edge_rows:
        lines_by_community[community_by_node["device", edge_row["device_id"]]].update(
            edge_row["biz_lines"]
        )
    members_by_community = {
        min(node for node_type, node in members if node_type == "device"): members
        for members in communities
    }
    for row in rows:
        assert row["community_size"] == len(members_by_community[row["community"]])
        assert row["biz_lines"] == sorted(lines_by_community[row["community"]])
    gangs = collect_by_key(
        OutputStore(spark, settings.output_dir).latest("cross_line_gang_list").read(),
        "community",
    )
    assert {
        community: (gang["ip_cnt"], gang["is_cross_line"])
        for community, gang in gangs.items()
    } == {
        community: (
            sum(node_type == "ip" for node_type, _ in members),
            len(lines_by_community[community]) > 1,
        )
        for community, members in members_by_community.items()
        if len(members) >= 3
    }
    assert any(gang["is_cross_line"] for gang in gangs.values())
