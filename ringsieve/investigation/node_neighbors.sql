-- The node, community, degree and first neighbours of each requested value.
-- uses: resolved_values, identity_arcs
SELECT request_id, node IS NOT NULL AS is_found, node, node_type, community, degree, neighbors
FROM lookup_requests
LEFT JOIN resolved_values ON typed = value_a
LEFT JOIN (
    SELECT node, count(*) AS degree, list(neighbor ORDER BY neighbor)[:50] AS neighbors FROM identity_arcs GROUP BY node
) USING (node)
WHERE request_kind = 'node'
