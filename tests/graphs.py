"""Naive reference implementations used to verify the distributed graph algorithms."""

from collections import Counter, defaultdict

from tests.support import reference_components, group_by_label


def modularity(edges, communities):
    """Compute the standard weighted modularity."""
    community_of = {
        node: index for index, community in enumerate(communities) for node in community
    }
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    community_degree = Counter()
    for src, dst, weight in edges:
        internal_weight += weight * (community_of[src] == community_of[dst])
        community_degree[community_of[src]] += weight
        community_degree[community_of[dst]] += weight
    return internal_weight / total_weight - sum(
        (weight / (2 * total_weight)) ** 2 for weight in community_degree.values()
    )


def assert_connected(edges, communities):
    """Assert that the communities cover all nodes and that each induces a connected subgraph."""
    community_of = {node: community for community in communities for node in community}
    assert (
        reference_components(
            [edge for edge in edges if community_of[edge[0]] is community_of[edge[1]]],
            community_of,
        )
        == communities
    )


def greedy_modularity_communities(edges):
    """Detect communities with sequential multi-level modularity optimization (Louvain)."""
    total_degree = 2 * sum(weight for *_, weight in edges)
    labels = {node: node for edge in edges for node in edge[:2]}
    while True:
        adjacency, degree = defaultdict(Counter), Counter()
        for src, dst, weight in edges:
            for a, b in ((labels[src], labels[dst]), (labels[dst], labels[src])):
                degree[a] += weight
                adjacency[a][b] += weight * (a != b)
        community_of, community_degree, changed = (
            {node: node for node in degree},
            Counter(degree),
            True,
        )
        while changed:
            changed = False
            for node in sorted(community_of):
                community_degree[community_of[node]] -= degree[node]
                weight_to_community = Counter({community_of[node]: 1e-9})
                for neighbor, weight in adjacency[node].items():
                    weight_to_community[community_of[neighbor]] += weight
                best = max(
                    weight_to_community,
                    key=lambda c: weight_to_community[c]
                    - degree[node] * community_degree[c] / total_degree,
                )
                changed |= best != community_of[node]
                community_of[node] = best
                community_degree[best] += degree[node]
        if len(set(community_of.values())) == len(community_of):
            return group_by_label(labels.items())
        labels = {node: community_of[label] for node, label in labels.items()}


def all_simple_paths(edges, source, target, max_hops):
    """Return all simple paths of up to ``max_hops`` edges, sorted by length and then lexicographically."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    results, frontier = [], [[source]]
    for _ in range(max_hops + 1):
        results += sorted(path for path in frontier if path[-1] == target)
        frontier = [
            [*path, node]
            for path in frontier
            if path[-1] != target
            for node in neighbors[path[-1]] - set(path)
        ]
    return results


def max_modularity_gain(edges, communities):
    """Return the largest modularity gain from merging two communities or moving one node, possibly to a new one."""
    community_of = {
        node: index for index, community in enumerate(communities) for node in community
    }
    total_degree = 2 * sum(weight for *_, weight in edges)
    degree = Counter()
    community_degree = Counter()
    weight_to_community = defaultdict(Counter)
    pair_weights = Counter()
    for src, dst, weight in edges:
        for a, b in ((src, dst), (dst, src)):
            degree[a] += weight
            community_degree[community_of[a]] += weight
            weight_to_community[a][community_of[b]] += weight
            pair_weights[community_of[a], community_of[b]] += weight

    def insertion_gain(node, target):
        return (
            weight_to_community[node][target]
            - degree[node]
            * (community_degree[target] - degree[node] * (target == community_of[node]))
            / total_degree
        )

    move_gains = [
        insertion_gain(node, target) - insertion_gain(node, community_of[node])
        for node in community_of
        for target in [None, *weight_to_community[node]]
    ]
    merge_gains = [
        weight - community_degree[a] * community_degree[b] / total_degree
        for (a, b), weight in pair_weights.items()
        if a != b
    ]
    return 2 * max(move_gains + merge_gains) / total_degree
