-- The 200 best-connected nodes of every community and the links among them.
-- uses: identity_components, identity_arcs
WITH kept AS (
    SELECT community, row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, node)::INT AS node_rank,
        node, node_type, count(*) AS degree, component_size AS total_nodes
    FROM identity_components JOIN identity_arcs USING (node)
    WHERE community IS NOT NULL
    GROUP BY community, node, node_type, component_size
    QUALIFY node_rank <= 200
)
SELECT kept.*, coalesce(list(neighbor ORDER BY neighbor) FILTER (neighbor IS NOT NULL), []) AS linked_nodes
FROM kept LEFT JOIN (SELECT * FROM identity_arcs WHERE neighbor IN (SELECT node FROM kept)) USING (node)
GROUP BY ALL
