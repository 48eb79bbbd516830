-- The connected components of the identity graph.
-- uses: identity_edges
WITH RECURSIVE links AS (
    SELECT DISTINCT a.device_id AS one, b.device_id AS other
    FROM identity_edges a JOIN identity_edges b USING (entity_node)
), reach (device_id, root) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, root FROM reach JOIN links ON one = device_id WHERE root < other
), members AS (
    SELECT device_id, min(root) AS root FROM reach GROUP BY device_id
), nodes AS (
    SELECT 'device' AS node_type, device_id AS node, root FROM members
    UNION
    SELECT entity_type, entity_node, root FROM identity_edges JOIN members USING (device_id)
)
SELECT node_type, node, CASE WHEN count(*) OVER component >= 3 THEN root END AS community,
    count(*) OVER component AS component_size
FROM nodes
WINDOW component AS (PARTITION BY root)
