-- The smallest shortest path of each request, by walking down the distances to its target.
-- uses: resolved_values, identity_arcs, identity_components
WITH RECURSIVE asked AS (
    SELECT request_id, a.node AS node_a, b.node AS node_b, a.community <> b.community AS apart
    FROM lookup_requests
    LEFT JOIN resolved_values a ON a.typed = value_a
    LEFT JOIN resolved_values b ON b.typed = value_b
    WHERE request_kind = 'path'
), walks (target, node, hops) AS (
    SELECT node_b, node_b, 0 FROM asked WHERE node_a IS NOT NULL AND apart IS NOT true
    UNION
    SELECT target, neighbor, hops + 1 FROM walks JOIN identity_arcs USING (node) WHERE hops < 21
), distances AS (
    SELECT target, node, min(hops) AS hops FROM walks GROUP BY ALL
), steps AS (
    SELECT here.target, here.node, min(neighbor) AS onward
    FROM distances here
    JOIN identity_arcs USING (node)
    JOIN distances there ON there.target = here.target AND there.node = neighbor AND there.hops = here.hops - 1
    GROUP BY ALL
), trail (request_id, target, node, place) AS (
    SELECT request_id, target, node, 0 FROM asked JOIN distances ON target = node_b AND node = node_a
    UNION ALL
    SELECT request_id, target, onward, place + 1 FROM trail JOIN steps USING (target, node)
), paths AS (
    SELECT request_id, max(place) AS hop_cnt,
        list(node ORDER BY place) AS path_nodes, list(node_type ORDER BY place) AS node_types
    FROM trail JOIN identity_components USING (node)
    GROUP BY request_id
)
SELECT request_id, node_a, node_b,
    CASE WHEN node_a IS NULL OR node_b IS NULL THEN 'unknown_node' WHEN node_a = node_b THEN 'same_node'
        WHEN apart THEN 'different_community' WHEN hop_cnt IS NOT NULL THEN 'found' ELSE 'not_found'
    END AS outcome,
    hop_cnt, path_nodes, node_types
FROM asked LEFT JOIN paths USING (request_id)
