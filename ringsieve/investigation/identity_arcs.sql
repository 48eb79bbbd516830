-- The edges of the identity graph, once from either end.
-- uses: identity_edges
SELECT device_id AS node, entity_node AS neighbor FROM identity_edges
UNION ALL
SELECT entity_node, device_id FROM identity_edges
